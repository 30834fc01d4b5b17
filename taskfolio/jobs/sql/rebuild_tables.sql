WITH RECURSIVE links AS MATERIALIZED $stored_references,
texts (table_name, row_key, limited, limits) AS (
    SELECT 'customers', customer_id,
        [customer_id, first_name, last_name, nationality, job, phone, email],
        [10, 50, 50, 50, 50, 10, 50]
    FROM customers
    UNION ALL
    SELECT 'requirements', requirement_id, [requirement_id], [10] FROM requirements
    UNION ALL
    SELECT 'projects', project_id, [project_id, project_name], [10, 50] FROM projects
    UNION ALL
    SELECT 'companies', company_id,
        [company_id, company_name, country, city, address, company_type], [10, 50, 50, 50, 20, 30]
    FROM companies
    UNION ALL
    SELECT 'departments', department_id, [department_id, department_name], [10, 50] FROM departments
    UNION ALL
    SELECT 'employees', employee_id,
        [employee_id, first_name, last_name, nationality, job, phone, email],
        [10, 50, 50, 50, 50, 10, 50]
    FROM employees
    UNION ALL
    SELECT 'tasks', task_id, [task_id, task_name, status], [10, 50, 20] FROM tasks
), faulty AS (
    SELECT table_name, row_key
    FROM (SELECT *, unnest(limited) AS value, unnest(limits) AS max_length FROM texts)
    WHERE length(rtrim(value, ' ')) > max_length
    UNION
    SELECT 'customers', customer_id FROM customers
    QUALIFY gender NOT IN ('Male', 'Female', 'Trans') OR birthday < DATE '0001-01-01'
        OR count(*) OVER (PARTITION BY phone) > 1 OR count(*) OVER (PARTITION BY email) > 1
    UNION
    SELECT 'employees', employee_id FROM employees
    QUALIFY gender NOT IN ('Male', 'Female', 'Trans') OR birthday < DATE '0001-01-01'
        OR count(*) OVER (PARTITION BY phone) > 1 OR count(*) OVER (PARTITION BY email) > 1
    UNION
    SELECT table_name, row_key FROM $stored_reference_audit
), bad AS (
    SELECT * FROM faulty
    UNION
    SELECT child_table, child_key FROM bad JOIN links USING (table_name, row_key)
), ages AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, age FROM $customer_age
    UNION ALL
    SELECT 'employees', employee_id, age FROM $employee_age
), counts AS (
    SELECT 'projects' AS table_name, project_id AS row_key, count(*) AS n,
        count(*) FILTER (status = 'Complete') AS done
    FROM tasks
    WHERE task_id NOT IN (SELECT row_key FROM bad WHERE table_name = 'tasks')
    GROUP BY project_id
)
SELECT table_name, row_key, bad.row_key IS NULL AS loaded, if(loaded, age, NULL) AS age,
    if(loaded AND table_name = 'projects',
        CAST(coalesce((20000 * done + n) // nullif(2 * n, 0), 0) * 0.01 AS DECIMAL(5, 2)),
        NULL) AS progress
FROM $stored_keys
LEFT JOIN bad USING (table_name, row_key)
LEFT JOIN ages USING (table_name, row_key)
LEFT JOIN counts USING (table_name, row_key)
