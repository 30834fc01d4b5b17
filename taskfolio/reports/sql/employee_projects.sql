SELECT e.call_id, e.employee_id, e.name AS employee_name, e.job, e.manager_name,
    p.project_name, p.cost, CAST(g.progress AS DECIMAL(10, 2)) AS progress
FROM $found_employees e
JOIN tasks t USING (employee_id)
JOIN projects p USING (project_id)
JOIN $project_progress g USING (project_id)
WHERE e.report = 'employee_projects'
    AND NOT EXISTS (SELECT 1 FROM employees member WHERE member.manager_id = e.employee_id)
