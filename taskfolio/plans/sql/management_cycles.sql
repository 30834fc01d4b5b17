SELECT employee_id, min(manager_id) AS cycle_id, CAST(count(*) AS INTEGER) AS cycle_length
FROM $superiors
GROUP BY employee_id
HAVING bool_or(manager_id = employee_id)
