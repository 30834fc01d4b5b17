SELECT e.call_id, e.employee_id AS emp_id, e.name AS emp_name, e.job, e.manager_name, t.task_name,
    CASE WHEN t.finish_time <= p.end_date THEN 'In Time' ELSE 'Overtime' END AS task_status
FROM $found_employees e
JOIN tasks t USING (employee_id)
JOIN projects p USING (project_id)
WHERE e.report = 'employee_tasks'
