SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month_start,
    old_row.status AS from_status, new_row.status AS to_status,
    count(*) AS transition_count, count(DISTINCT task_id) AS task_count
FROM $change_steps
WHERE old_row IS NOT NULL AND new_row IS NOT NULL AND old_row.status IS DISTINCT FROM new_row.status
GROUP BY ALL
