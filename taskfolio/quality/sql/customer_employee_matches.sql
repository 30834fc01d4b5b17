WITH matches AS (
    SELECT customer_id, employee_id, 'phone' AS kind
    FROM customers c JOIN employees e ON c.phone = e.phone AND c.phone <> ''
    UNION ALL
    SELECT customer_id, employee_id, 'email'
    FROM customers c JOIN employees e ON lower(c.email) = lower(e.email) AND c.email <> ''
), effort AS (
    SELECT customer_id, employee_id, task_id
    FROM tasks JOIN projects USING (project_id) JOIN requirements USING (requirement_id)
)
SELECT customer_id, employee_id, bool_or(kind = 'phone') AS same_phone,
    bool_or(kind = 'email') AS same_email, count(DISTINCT task_id) AS own_task_count
FROM matches
LEFT JOIN effort USING (customer_id, employee_id)
GROUP BY ALL
