-- Each employee and every stored employee reached by following manager_id one or more times.
WITH RECURSIVE links AS (
    SELECT employee_id, manager_id FROM employees
    WHERE manager_id IN (SELECT employee_id FROM employees)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.employee_id, links.manager_id
    FROM reached JOIN links ON links.employee_id = reached.manager_id
)
SELECT * FROM reached
