SELECT task_id, 'complete_without_finish' AS finding, project_id
FROM tasks WHERE status = 'Complete' AND finish_time IS NULL
UNION ALL
SELECT task_id, 'misspelt_complete', project_id
FROM tasks WHERE status <> 'Complete' AND lower(trim(status, ' ')) = 'complete'
UNION ALL
SELECT task_id, 'finish_before_accept', project_id FROM tasks WHERE finish_time < accept_time
UNION ALL
SELECT task_id, 'accepted_after_deadline', project_id
FROM tasks JOIN projects USING (project_id) WHERE accept_time > end_date
UNION ALL
SELECT task_id, 'entered_twice', project_id
FROM tasks
QUALIFY task_id > min(task_id) OVER (
    PARTITION BY task_name, accept_time, finish_time, status, project_id, employee_id
)
