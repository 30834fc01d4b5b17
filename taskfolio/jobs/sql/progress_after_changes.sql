SELECT project_id, a.progress AS progress_before, b.progress AS progress_after
FROM $project_progress a
JOIN $progress_stream b USING (project_id)
