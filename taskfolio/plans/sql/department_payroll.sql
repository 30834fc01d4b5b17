SELECT department_id, company_id, count(employee_id) AS headcount,
    count(*) FILTER (employee_id IN (SELECT manager_id FROM employees)) AS manager_count,
    coalesce(sum(salary), 0) AS total_salary,
    list_sort(list(salary))[(count(*) + 1) // 2] AS median_salary, avg(age) AS mean_age
FROM departments
LEFT JOIN employees USING (department_id)
LEFT JOIN $employee_age USING (employee_id)
GROUP BY department_id, company_id
