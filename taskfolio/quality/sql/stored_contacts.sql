SELECT 'customers' AS table_name, 'phone' AS column_name, phone AS value FROM customers
UNION ALL SELECT 'customers', 'email', email FROM customers
UNION ALL SELECT 'employees', 'phone', phone FROM employees
UNION ALL SELECT 'employees', 'email', email FROM employees
