SELECT task_id, done.seq AS complete_seq, done.changed_at AS completed_at,
    later.seq AS reopen_seq, later.changed_at AS reopened_at, later.status AS reopen_status
FROM task_changes done
JOIN task_changes later USING (task_id)
WHERE done.op <> 'delete' AND done.status = 'Complete'
    AND later.op <> 'delete' AND later.status IS DISTINCT FROM 'Complete' AND later.seq > done.seq
    AND later.changed_at BETWEEN done.changed_at AND done.changed_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY done.seq ORDER BY later.seq) = 1
