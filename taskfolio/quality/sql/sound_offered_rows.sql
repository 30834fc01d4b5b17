-- The offered rows that keep the row rules, with a map from column name to value.
SELECT row_id, table_name, row_key, sent_at, map(list(column_name), list(value)) AS cell,
    bool_or(omitted AND column_name = 'progress') AS defaulted
FROM $offered_cells
GROUP BY row_id, table_name, row_key, sent_at
HAVING count(broken_rule) = 0
