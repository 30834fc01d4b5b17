SELECT 'customers' AS table_name, customer_id AS row_key,
    [customer_id, first_name, last_name, nationality, gender, birthday::TEXT, job, phone, email]
        AS cells
FROM customers
UNION ALL
SELECT 'requirements', requirement_id, [requirement_id, requirement, fund::TEXT, customer_id]
FROM requirements
UNION ALL
SELECT 'projects', project_id,
    [project_id, project_name, cost::TEXT, requirement_id,
        strftime(start_date, '%Y-%m-%d %H:%M:%S.%f'), strftime(end_date, '%Y-%m-%d %H:%M:%S.%f')]
FROM projects
UNION ALL
SELECT 'companies', company_id, [company_id, company_name, country, city, address, company_type]
FROM companies
UNION ALL
SELECT 'departments', department_id, [department_id, department_name, company_id] FROM departments
UNION ALL
SELECT 'employees', employee_id,
    [employee_id, first_name, last_name, nationality, gender, birthday::TEXT, job, salary::TEXT,
        manager_id, phone, email, department_id]
FROM employees
UNION ALL
SELECT 'tasks', task_id,
    [task_id, task_name, strftime(accept_time, '%Y-%m-%d %H:%M:%S.%f'),
        strftime(finish_time, '%Y-%m-%d %H:%M:%S.%f'), status, project_id, employee_id]
FROM tasks
