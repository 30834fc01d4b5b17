WITH RECURSIVE below AS (
    SELECT employee_id, employee_id AS top_id, 0 AS depth
    FROM employees
    WHERE manager_id IS NULL OR manager_id = employee_id
        OR manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, top_id, depth + 1
    FROM below
    JOIN employees e ON e.manager_id = below.employee_id AND e.manager_id <> e.employee_id
)
SELECT employee_id, top_id, depth FROM employees LEFT JOIN below USING (employee_id)
