SELECT t.employee_id, t.task_name,
    CASE WHEN t.finish_time <= p.end_date THEN 'In Time' ELSE 'Over Time' END AS status
FROM tasks t
JOIN projects p USING (project_id)
WHERE t.employee_id IN (SELECT employee_id FROM employees)
