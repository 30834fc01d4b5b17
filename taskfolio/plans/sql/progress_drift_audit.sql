WITH refreshes AS (
    SELECT project_id, max(seq) AS seq FROM task_changes WHERE op <> 'delete' GROUP BY project_id
)
SELECT project_id, coalesce(refreshed.progress, original.progress) AS recorded_progress,
    latest.progress AS true_progress
FROM $project_progress original
JOIN $progress_stream latest USING (project_id)
LEFT JOIN refreshes USING (project_id)
LEFT JOIN $progress_history refreshed USING (project_id, seq)
WHERE recorded_progress <> true_progress
