SELECT company_id,
    CAST(row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, employee_id) AS INTEGER)
        AS place,
    employee_id, first_name || ' ' || last_name AS employee_name, count(*) AS late_count
FROM $linked_tasks
WHERE late
GROUP BY company_id, employee_id, first_name, last_name
QUALIFY place <= 3
