WITH timed AS (
    SELECT *, TIMESTAMP '2025-02-28' AS today,
        CAST(epoch_us(today) - epoch_us(start_date) AS HUGEINT) AS used,
        CAST(epoch_us(end_date) - epoch_us(start_date) AS HUGEINT) AS planned
    FROM projects JOIN $project_progress USING (project_id)
)
SELECT project_id, progress,
    CASE WHEN end_date <= today THEN 100.00 WHEN start_date >= today THEN 0.00
        ELSE CAST((20000 * used + planned) // (2 * nullif(planned, 0)) * 0.01 AS DECIMAL(5, 2))
    END AS elapsed,
    CAST(round(cost * progress * 0.01, 2) AS DECIMAL(19, 2)) AS earned_value,
    CASE WHEN progress = 100 THEN 'done' WHEN end_date < today THEN 'overdue'
        WHEN start_date > today THEN 'not_started' WHEN progress < elapsed THEN 'behind'
        ELSE 'on_track'
    END AS state
FROM timed
