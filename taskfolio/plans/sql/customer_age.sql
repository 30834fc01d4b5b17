SELECT customer_id, birthday,
    CAST(date_part('year', age(TIMESTAMP '2025-02-28', birthday::TIMESTAMP)) AS INTEGER) AS age
FROM customers
