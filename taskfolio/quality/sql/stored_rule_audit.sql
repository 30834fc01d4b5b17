WITH cells AS (
    SELECT table_name, row_key, column_name, max_length, parent,
        cells[list_position([name FOR name IN names IF name <> 'age'], column_name)] AS value
    FROM $table_scan JOIN $declared_columns USING (table_name)
)
SELECT table_name, row_key, 'type' AS rule, column_name, value
FROM cells WHERE length(rtrim(value, ' ')) > max_length
UNION ALL
SELECT table_name, row_key, 'allowed_values', column_name, value
FROM cells WHERE column_name = 'gender' AND value NOT IN ('Male', 'Female', 'Trans')
UNION ALL
SELECT table_name, row_key, 'date_range', column_name, value
FROM cells WHERE column_name = 'birthday' AND try_cast(value AS DATE) < DATE '0001-01-01'
UNION ALL
SELECT table_name, row_key, 'unique', column_name, value
FROM cells WHERE column_name IN ('phone', 'email')
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, value) > 1
UNION ALL
SELECT c.table_name, c.row_key, 'reference', column_name, value
FROM cells c
ANTI JOIN (SELECT * FROM $rebuild_tables WHERE loaded) p
    ON p.table_name = c.parent AND p.row_key = c.value
WHERE parent IS NOT NULL AND value IS NOT NULL
