WITH cells AS MATERIALIZED $offered_cells
SELECT *
FROM cells c
WHERE parent IS NOT NULL AND value IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM $stored_keys s WHERE s.table_name = c.parent AND s.row_key = c.value
    )
    AND NOT EXISTS (
        SELECT 1 FROM cells p
        WHERE p.is_key AND p.table_name = c.parent AND p.value = c.value
            AND p.batch_id <= c.batch_id
    )
