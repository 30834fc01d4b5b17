SELECT employee_id, count(task_id) AS task_count, count(DISTINCT project_id) AS project_count,
    count(*) FILTER (status = 'Complete') AS complete_count,
    count(*) FILTER (finish_time <= end_date) AS in_time_count,
    count(*) FILTER (finish_time > end_date) AS finished_late_count,
    count(task_id) FILTER (finish_time IS NULL) AS unfinished_count,
    CAST((20000 * in_time_count + task_count) // (2 * nullif(task_count, 0)) * 0.01
        AS DECIMAL(5, 2)) AS in_time_pct
FROM employees
LEFT JOIN (SELECT * FROM tasks JOIN projects USING (project_id)) USING (employee_id)
GROUP BY employee_id
