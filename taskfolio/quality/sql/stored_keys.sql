SELECT 'customers' AS table_name, customer_id AS row_key FROM customers
UNION ALL SELECT 'requirements', requirement_id FROM requirements
UNION ALL SELECT 'projects', project_id FROM projects
UNION ALL SELECT 'companies', company_id FROM companies
UNION ALL SELECT 'departments', department_id FROM departments
UNION ALL SELECT 'employees', employee_id FROM employees
UNION ALL SELECT 'tasks', task_id FROM tasks
