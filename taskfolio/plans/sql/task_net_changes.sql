WITH compared AS (
    SELECT task_id, a.task_id IS NULL AS is_new, b.task_id IS NULL AS is_gone,
        concat_ws(',',
            CASE WHEN a.task_name IS DISTINCT FROM b.task_name THEN 'task_name' END,
            CASE WHEN a.accept_time IS DISTINCT FROM b.accept_time THEN 'accept_time' END,
            CASE WHEN a.finish_time IS DISTINCT FROM b.finish_time THEN 'finish_time' END,
            CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
            CASE WHEN a.project_id IS DISTINCT FROM b.project_id THEN 'project_id' END,
            CASE WHEN a.employee_id IS DISTINCT FROM b.employee_id THEN 'employee_id' END
        ) AS differing
    FROM tasks a FULL JOIN $task_changes_merge b USING (task_id)
)
SELECT task_id,
    CASE WHEN is_new THEN 'inserted' WHEN is_gone THEN 'deleted' ELSE 'updated' END AS kind,
    CASE WHEN kind = 'updated' THEN differing END AS changed_columns,
    (SELECT max(seq) FROM task_changes c WHERE c.task_id = compared.task_id) AS last_seq
FROM compared
WHERE is_new OR is_gone OR differing <> ''
