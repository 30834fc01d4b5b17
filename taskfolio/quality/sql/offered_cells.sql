-- Each well-formed offered row and declared column, with its value and what is wrong with it.
WITH written AS (
    SELECT row_id, batch_id, sent_at, d.*, NOT list_contains(column_names, column_name) AS omitted,
        CASE WHEN NOT omitted THEN literals[list_position(column_names, column_name)]
            WHEN column_name = 'progress' THEN '0.00'
        END AS literal
    FROM insert_rows JOIN $declared_columns d USING (table_name)
    WHERE len(column_names) = len(literals) AND list_unique(column_names) = len(column_names)
        AND list_has_all(names, column_names)
), valued AS (
    SELECT *,
        if(trim(substr(literal, max_length + 1), ' ') = '', left(literal, max_length), literal)
            AS value,
        regexp_full_match(literal[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(literal[:10] AS DATE) IS NOT NULL AS starts_with_day
    FROM written
)
SELECT *, max(value) FILTER (is_key) OVER (PARTITION BY row_id) AS row_key,
    CASE WHEN value IS NULL THEN NULL
        WHEN kind = 'text' THEN if(length(value) > max_length, 'too_long', NULL)
        WHEN kind = 'date' THEN if(starts_with_day AND length(value) = 10, NULL, 'unreadable')
        WHEN kind = 'time' THEN if(
            starts_with_day AND value >= '0001'
                AND regexp_full_match(value[11:], '( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'),
            NULL, 'unreadable')
        WHEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 'unreadable'
        WHEN kind = 'money' AND try_cast(value AS DECIMAL(19, 2)) IS NULL THEN 'overflow'
        WHEN kind = 'money' AND abs(try_cast(value AS DECIMAL(38, 2))) > 99999999999999999.99
            THEN 'overflow'
        WHEN kind = 'percent' AND (abs(try_cast(value AS DECIMAL(38, 2))) < 1000) IS NOT TRUE
            THEN 'overflow'
    END AS problem,
    CASE WHEN value IS NULL THEN if(required, 1, NULL)
        WHEN problem IS NOT NULL THEN 2
        WHEN column_name = 'gender' AND value NOT IN ('Male', 'Female', 'Trans') THEN 3
        WHEN column_name = 'birthday' AND prefix(value, '0000') THEN 4
    END AS broken_rule
FROM valued
