SELECT DISTINCT task_id, project_id, finish_time, end_date,
    (epoch_us(finish_time) - epoch_us(end_date)) // 1000000 AS overrun_seconds
FROM task_changes
JOIN projects USING (project_id)
WHERE op <> 'delete' AND finish_time > end_date
