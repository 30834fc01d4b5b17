SELECT t.task_id, CAST(date_trunc('month', t.accept_time) AS DATE) AS accept_month, t.status,
    timed.status AS timeliness, t.project_id, p.project_name, p.cost, p.requirement_id,
    r.customer_id, cu.first_name || ' ' || cu.last_name AS customer_name,
    t.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
    e.manager_id, e.department_id, d.company_id, co.company_name
FROM tasks t
LEFT JOIN $task_timeliness timed USING (task_id)
LEFT JOIN projects p USING (project_id)
LEFT JOIN requirements r USING (requirement_id)
LEFT JOIN customers cu USING (customer_id)
LEFT JOIN employees e USING (employee_id)
LEFT JOIN departments d USING (department_id)
LEFT JOIN companies co USING (company_id)
