SELECT row_id, table_name, row_key, column_name, value
FROM $unmet_references
WHERE column_name <> 'manager_id'
