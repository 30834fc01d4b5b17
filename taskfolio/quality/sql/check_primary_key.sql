SELECT row_id, table_name, row_key, stored.row_key IS NOT NULL AS is_stored,
    count(*) OVER (PARTITION BY table_name, row_key) AS offered_count
FROM $offered_cells
LEFT JOIN $stored_keys stored USING (table_name, row_key)
WHERE is_key AND value IS NOT NULL
QUALIFY is_stored OR offered_count > 1
