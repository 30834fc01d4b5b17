-- Each distinct change with its task's row before and after; null where the task does not exist.
WITH events AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM task_changes
    UNION ALL BY NAME
    SELECT *, 'stored' AS op FROM tasks
), states AS (
    SELECT task_id, seq, changed_at,
        CASE WHEN op <> 'delete'
            THEN struct_pack(task_name, accept_time, finish_time, status, project_id, employee_id)
        END AS new_row
    FROM events
)
SELECT *, lag(new_row) OVER (PARTITION BY task_id ORDER BY seq NULLS FIRST) AS old_row FROM states
