WITH RECURSIVE staff AS MATERIALIZED (
    SELECT employee_id, manager_id,
        EXISTS (
            SELECT 1 FROM key_removals
            WHERE table_name = 'employees' AND row_key = employee_id AND new_key IS NULL
        ) AS leaves
    FROM employees
), climb AS (
    SELECT e.employee_id, e.manager_id, m.employee_id AS reached, m.manager_id AS onward, m.leaves
    FROM staff e JOIN staff m ON m.employee_id = e.manager_id
    WHERE m.leaves AND NOT e.leaves
    UNION
    SELECT c.employee_id, c.manager_id, m.employee_id, m.manager_id, m.leaves
    FROM climb c JOIN staff m ON m.employee_id = c.onward
    WHERE c.leaves
)
SELECT employee_id, manager_id,
    max(reached) FILTER (NOT leaves AND reached <> employee_id) AS new_manager_id
FROM climb
GROUP BY employee_id, manager_id
