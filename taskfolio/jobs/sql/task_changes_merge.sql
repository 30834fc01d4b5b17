SELECT *, CAST(NULL AS BIGINT) AS last_seq FROM tasks ANTI JOIN task_changes USING (task_id)
UNION ALL
SELECT task_id, task_name, accept_time, finish_time, status, project_id, employee_id, seq
FROM task_changes
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1 AND op <> 'delete'
