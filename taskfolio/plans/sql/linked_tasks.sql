-- The tasks whose employee, department, company and project all exist.
SELECT *, (finish_time <= end_date) IS NOT TRUE AS late
FROM tasks
JOIN projects USING (project_id)
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
JOIN companies USING (company_id)
