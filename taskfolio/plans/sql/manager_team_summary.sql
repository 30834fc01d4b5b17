WITH team_tasks AS (
    SELECT *, row_number() OVER (PARTITION BY manager_id, project_id) AS nth
    FROM employees
    LEFT JOIN (SELECT * FROM tasks JOIN projects USING (project_id)) USING (employee_id)
    WHERE manager_id IN (SELECT employee_id FROM employees)
)
SELECT manager_id, count(DISTINCT employee_id) AS team_size, count(task_id) AS task_count,
    count(task_id) FILTER ((finish_time <= end_date) IS NOT TRUE) AS late_count,
    count(DISTINCT project_id) AS project_count,
    coalesce(sum(cost) FILTER (nth = 1), 0) AS project_cost
FROM team_tasks
GROUP BY manager_id
