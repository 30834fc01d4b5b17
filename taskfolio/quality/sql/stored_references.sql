SELECT 'requirements' AS child_table, requirement_id AS child_key, 'customer_id' AS column_name,
    'customers' AS table_name, customer_id AS row_key
FROM requirements
UNION ALL
SELECT 'projects', project_id, 'requirement_id', 'requirements', requirement_id FROM projects
UNION ALL
SELECT 'departments', department_id, 'company_id', 'companies', company_id FROM departments
UNION ALL
SELECT 'employees', employee_id, 'department_id', 'departments', department_id FROM employees
UNION ALL
SELECT 'employees', employee_id, 'manager_id', 'employees', manager_id FROM employees
UNION ALL
SELECT 'tasks', task_id, 'project_id', 'projects', project_id FROM tasks
UNION ALL
SELECT 'tasks', task_id, 'employee_id', 'employees', employee_id FROM tasks
