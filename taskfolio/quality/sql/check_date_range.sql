SELECT row_id, table_name, row_key, column_name, value
FROM $offered_cells
WHERE column_name = 'birthday' AND problem IS NULL AND prefix(value, '0000')
