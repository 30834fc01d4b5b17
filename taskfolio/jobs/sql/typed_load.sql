SELECT row_id,
    cell['task_id'] AS task_id,
    cell['task_name'] AS task_name,
    CAST(cell['accept_time'] AS TIMESTAMP) AS accept_time,
    CAST(cell['finish_time'] AS TIMESTAMP) AS finish_time,
    cell['status'] AS status,
    cell['project_id'] AS project_id,
    cell['employee_id'] AS employee_id
FROM $sound_offered_rows
WHERE table_name = 'tasks'
