SELECT child_table AS table_name, child_key AS row_key, column_name, r.row_key AS value
FROM $stored_references r
ANTI JOIN $stored_keys USING (table_name, row_key)
WHERE r.row_key IS NOT NULL
