WITH steps AS (
    SELECT * FROM $change_steps WHERE seq IS NOT NULL
), signed AS (
    SELECT seq, changed_at, old_row.project_id, old_row.status, -1 AS step FROM steps
    UNION ALL
    SELECT seq, changed_at, new_row.project_id, new_row.status, 1 FROM steps
), counts AS (
    SELECT DISTINCT project_id, seq, changed_at,
        CAST(task_count + sum(step) OVER so_far AS BIGINT) AS n,
        CAST(complete_count + sum(if(status = 'Complete', step, 0)) OVER so_far AS BIGINT) AS done
    FROM signed JOIN $project_progress USING (project_id)
    WINDOW so_far AS (PARTITION BY project_id ORDER BY seq)
)
SELECT project_id, seq, changed_at, n AS task_count, done AS complete_count,
    CAST(coalesce((20000 * done + n) // nullif(2 * n, 0), 0) * 0.01 AS DECIMAL(5, 2)) AS progress
FROM counts
