SELECT task_id, project_id, employee_id, status, changed_at,
    CAST((epoch_us(max(changed_at) OVER ()) - epoch_us(changed_at)) // 86400000000 AS INTEGER)
        AS idle_days
FROM task_changes
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1
    AND op <> 'delete' AND status IS DISTINCT FROM 'Complete' AND idle_days >= 14
