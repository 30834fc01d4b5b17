SELECT employee_id, project_id, count(*) AS task_count
FROM tasks JOIN employees USING (employee_id) JOIN projects USING (project_id)
GROUP BY ALL
