WITH instants AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(accept_time)), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH
    )) AS instant
    FROM tasks
)
SELECT company_id, CAST(instant AS DATE) AS month_start, count(*) AS open_count,
    count(*) FILTER (end_date < instant) AS overdue_count
FROM $linked_tasks
JOIN instants ON accept_time < instant AND coalesce(finish_time, 'infinity') >= instant
GROUP BY ALL
