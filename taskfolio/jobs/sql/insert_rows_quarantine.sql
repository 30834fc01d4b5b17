WITH RECURSIVE cells AS MATERIALIZED $offered_cells,
judged AS (
    SELECT row_id, ['not_null', 'type', 'allowed_values', 'date_range'][min(broken_rule)] AS verdict
    FROM cells GROUP BY row_id
), sound AS (
    SELECT * FROM cells WHERE row_id IN (SELECT row_id FROM judged WHERE verdict IS NULL)
), holders AS (
    SELECT row_id, table_name, if(is_key, 'key', column_name) AS column_name, value
    FROM sound WHERE is_key OR column_name IN ('phone', 'email')
    UNION ALL SELECT NULL, table_name, 'key', row_key FROM $stored_keys
    UNION ALL SELECT NULL, * FROM $stored_contacts
), outranked AS (
    SELECT row_id, min(if(column_name = 'key', 'primary_key', 'unique')) AS verdict
    FROM (
        SELECT * FROM holders
        QUALIFY row_number() OVER (
            PARTITION BY table_name, column_name, value ORDER BY row_id NULLS FIRST
        ) > 1
    )
    GROUP BY row_id
), candidates AS MATERIALIZED (
    SELECT * FROM sound ANTI JOIN outranked USING (row_id)
), needs AS MATERIALIZED (
    SELECT c.row_id, p.row_id AS parent_row
    FROM candidates c
    ANTI JOIN $stored_keys s ON s.table_name = c.parent AND s.row_key = c.value
    LEFT JOIN (SELECT * FROM candidates WHERE is_key) p
        ON p.table_name = c.parent AND p.value = c.value
    WHERE c.parent IS NOT NULL AND c.value IS NOT NULL
), orphans AS (
    SELECT row_id FROM needs WHERE parent_row IS NULL
    UNION
    SELECT needs.row_id FROM needs JOIN orphans ON parent_row = orphans.row_id
)
SELECT row_id, table_name,
    coalesce(if(judged.row_id IS NULL, 'shape', judged.verdict), outranked.verdict,
        if(orphans.row_id IS NULL, 'ok', 'reference')) AS verdict
FROM insert_rows
LEFT JOIN judged USING (row_id)
LEFT JOIN outranked USING (row_id)
LEFT JOIN orphans USING (row_id)
