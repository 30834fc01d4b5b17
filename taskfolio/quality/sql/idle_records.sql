WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM $stored_references WHERE column_name <> 'manager_id'
), busy AS (
    SELECT 'tasks' AS table_name, task_id AS row_key FROM tasks
    UNION
    SELECT links.table_name, links.row_key
    FROM busy JOIN links ON child_table = busy.table_name AND child_key = busy.row_key
)
SELECT table_name, row_key, count(child_key) AS child_count
FROM $stored_keys
ANTI JOIN busy USING (table_name, row_key)
LEFT JOIN links USING (table_name, row_key)
GROUP BY ALL
