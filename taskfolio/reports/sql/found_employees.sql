-- Each saved call and the employees it finds by id or name.
SELECT c.call_id, c.report, e.employee_id, e.first_name || ' ' || e.last_name AS name, e.job,
    (SELECT m.first_name || ' ' || m.last_name FROM employees m WHERE m.employee_id = e.manager_id)
        AS manager_name
FROM report_calls c
JOIN employees e ON (e.employee_id = c.argument
    OR lower(e.first_name || ' ' || e.last_name) LIKE lower('%' || c.argument || '%') ESCAPE '\')
