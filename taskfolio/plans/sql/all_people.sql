SELECT 'customers' AS table_name, customer_id AS person_id, birthday, job FROM customers
UNION ALL
SELECT 'employees', employee_id, birthday, job FROM employees
