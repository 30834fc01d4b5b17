SELECT row_id, table_name, row_key, column_name, value
FROM $offered_cells
WHERE column_name = 'gender' AND value NOT IN ('Male', 'Female', 'Trans')
