WITH held AS (
    SELECT * FROM tasks SEMI JOIN employees USING (employee_id)
    WHERE finish_time IS NULL OR finish_time > accept_time
), loads AS (
    SELECT a.employee_id, a.task_id, a.accept_time, count(*) AS at_once
    FROM held a
    JOIN held b ON a.employee_id = b.employee_id AND b.accept_time <= a.accept_time
        AND coalesce(b.finish_time, 'infinity') > a.accept_time
    GROUP BY ALL
)
SELECT employee_id, count(*) AS task_count, max(at_once) AS peak_tasks,
    first(accept_time ORDER BY at_once DESC, accept_time) AS peak_at
FROM loads
GROUP BY employee_id
