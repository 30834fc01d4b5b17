WITH stored AS MATERIALIZED $stored_keys,
checked AS (
    SELECT row_id, count(broken_rule) = 0 AS sound,
        bool_or(own.row_key IS NOT NULL OR contacts.value IS NOT NULL) AS clashes,
        bool_or(c.parent IS NOT NULL AND c.value IS NOT NULL AND named.row_key IS NULL
            AND NOT (c.column_name = 'manager_id' AND c.value = c.row_key)) AS waits
    FROM $offered_cells c
    LEFT JOIN (SELECT DISTINCT * FROM $stored_contacts) contacts
        USING (table_name, column_name, value)
    LEFT JOIN stored own ON own.table_name = c.table_name AND own.row_key = c.row_key
    LEFT JOIN stored named ON named.table_name = c.parent AND named.row_key = c.value
    GROUP BY row_id
)
SELECT row_id, table_name,
    CASE WHEN sound IS NOT TRUE THEN 'rejected' WHEN clashes THEN 'duplicate'
        WHEN waits THEN 'waiting' ELSE 'ready'
    END AS route
FROM insert_rows
LEFT JOIN checked USING (row_id)
