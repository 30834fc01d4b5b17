SELECT project_id, count(task_id) AS task_count,
    count(*) FILTER (status = 'Complete') AS complete_count,
    CAST(coalesce((20000 * complete_count + task_count) // nullif(2 * task_count, 0), 0) * 0.01
        AS DECIMAL(5, 2)) AS progress
FROM projects
LEFT JOIN tasks USING (project_id)
GROUP BY project_id
