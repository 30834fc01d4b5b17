SELECT row_id, table_name, row_key, column_name, omitted
FROM $offered_cells
WHERE required AND value IS NULL
