SELECT row_id, table_name, row_key, column_name, literal AS value, problem
FROM $offered_cells
WHERE problem IS NOT NULL
