SELECT request_id, child_table, column_name, count(*) AS child_count
FROM key_removals
JOIN $stored_keys USING (table_name, row_key)
JOIN $stored_references USING (table_name, row_key)
WHERE NOT (new_key IS NULL AND child_table = table_name AND child_key = row_key)
GROUP BY ALL
