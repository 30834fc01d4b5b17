WITH holders AS (
    SELECT row_id, table_name, row_key, column_name, value
    FROM $offered_cells
    WHERE column_name IN ('phone', 'email') AND value IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM $stored_contacts
)
SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS holder_count
FROM holders
QUALIFY holder_count > 1 AND row_id IS NOT NULL
