WITH RECURSIVE links AS MATERIALIZED $stored_references,
reached (table_name, row_key, path) AS (
    SELECT DISTINCT table_name, row_key, [table_name || row_key]
    FROM key_removals JOIN $stored_keys USING (table_name, row_key)
    WHERE new_key IS NULL
    UNION ALL
    SELECT child_table, child_key, list_append(path, child_table || child_key)
    FROM reached JOIN links USING (table_name, row_key)
    WHERE NOT list_contains(path, child_table || child_key)
)
SELECT table_name, row_key, CAST(min(len(path)) - 1 AS INTEGER) AS distance
FROM reached
GROUP BY ALL
