WITH sorted AS (
    SELECT project_id, count(*) AS n,
        list_sort(list((epoch_us(finish_time) - epoch_us(accept_time)) // 1000000)) AS durations
    FROM tasks JOIN projects USING (project_id)
    WHERE finish_time >= accept_time
    GROUP BY project_id
)
SELECT project_id, n AS task_count, durations[(n + 1) // 2] AS median_seconds,
    durations[(9 * n + 9) // 10] AS p90_seconds, durations[n] AS max_seconds,
    list_avg(durations) AS mean_seconds
FROM sorted
