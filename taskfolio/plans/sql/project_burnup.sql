WITH events AS (
    SELECT project_id, accept_time AS moment, 'accepted' AS kind FROM tasks
    UNION ALL
    SELECT project_id, finish_time, 'finished' FROM tasks WHERE finish_time IS NOT NULL
), weeks AS (
    SELECT project_id, CAST(date_trunc('week', moment) AS DATE) AS week_start,
        count(*) FILTER (kind = 'accepted') AS accepted,
        count(*) FILTER (kind = 'finished') AS finished
    FROM events JOIN projects USING (project_id)
    GROUP BY ALL
)
SELECT *, CAST(sum(accepted) OVER so_far AS BIGINT) AS accepted_total,
    CAST(sum(finished) OVER so_far AS BIGINT) AS finished_total
FROM weeks
WINDOW so_far AS (PARTITION BY project_id ORDER BY week_start)
