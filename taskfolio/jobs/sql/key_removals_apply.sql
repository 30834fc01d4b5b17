WITH stored AS MATERIALIZED $stored_keys
SELECT request_id,
    CASE WHEN named.row_key IS NULL THEN 'unknown'
        WHEN request_id > min(request_id) OVER (PARTITION BY r.table_name, r.row_key) THEN 'repeat'
        WHEN request_id IN (SELECT request_id FROM $check_parent_delete) THEN 'blocked'
        WHEN new_key IS NULL THEN 'deleted'
        WHEN length(new_key) > 10 OR taken.row_key IS NOT NULL
            OR request_id > min(request_id) OVER (PARTITION BY r.table_name, new_key) THEN 'bad_key'
        ELSE 'rekeyed'
    END AS outcome
FROM key_removals r
LEFT JOIN stored named ON named.table_name = r.table_name AND named.row_key = r.row_key
LEFT JOIN stored taken ON taken.table_name = r.table_name AND taken.row_key = r.new_key
