SELECT boss.call_id, boss.employee_id AS manager_id, boss.name AS manager_name, boss.job,
    p.project_name, p.cost, CAST(g.progress AS DECIMAL(10, 2)) AS progress
FROM $found_employees boss
JOIN employees member ON member.manager_id = boss.employee_id
JOIN tasks t ON t.employee_id = member.employee_id
JOIN projects p USING (project_id)
JOIN $project_progress g USING (project_id)
WHERE boss.report = 'manager_projects'
