SELECT project_id, CAST(changed_at AS DATE) AS change_day, count(DISTINCT seq) AS change_count,
    count(DISTINCT task_id) AS task_count,
    count(DISTINCT seq) FILTER (status = 'Complete') AS complete_count
FROM task_changes
WHERE op <> 'delete' AND project_id IS NOT NULL
GROUP BY ALL
