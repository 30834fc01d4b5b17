SELECT c.call_id, e.employee_id AS emp_id, e.first_name || ' ' || e.last_name AS emp_name,
    t.task_name, t.status
FROM report_calls c
JOIN employees e ON e.employee_id = c.argument
JOIN $employee_timeliness t USING (employee_id)
WHERE c.report = 'timeliness_search' AND c.search_by = 'ID'
