SELECT task_id, CAST(count(new_row) OVER life AS INTEGER) AS version, new_row.*,
    seq AS from_seq, lead(seq) OVER life AS to_seq,
    changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
FROM $change_steps
WHERE old_row IS DISTINCT FROM new_row
WINDOW life AS (PARTITION BY task_id ORDER BY seq NULLS FIRST)
QUALIFY new_row IS NOT NULL
