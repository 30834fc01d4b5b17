SELECT co.*, department_id, department_name, employee_id, first_name, last_name, nationality,
    gender, birthday,
    CAST(date_part('year', age(TIMESTAMP '2025-02-28', birthday::TIMESTAMP)) AS INTEGER) AS age,
    job, salary, manager_id, phone, email, t.* EXCLUDE (employee_id)
FROM tasks t
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
JOIN companies co USING (company_id)
ORDER BY company_id
