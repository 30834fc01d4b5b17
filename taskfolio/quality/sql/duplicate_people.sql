WITH people AS (
    SELECT 'customers' AS table_name, customer_id AS person_id, email, birthday FROM customers
    UNION ALL
    SELECT 'employees', employee_id, email, birthday FROM employees
)
SELECT table_name, person_id, email, first(person_id) OVER mailbox AS kept_id,
    birthday = first(birthday) OVER mailbox AS same_birthday
FROM people
WHERE email <> ''
WINDOW mailbox AS (PARTITION BY table_name, lower(email) ORDER BY person_id)
QUALIFY person_id <> kept_id
