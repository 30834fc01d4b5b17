SELECT row_id,
    cell['project_id'] AS project_id,
    cell['project_name'] AS project_name,
    CAST(cell['cost'] AS DECIMAL(19, 2)) AS cost,
    cell['requirement_id'] AS requirement_id,
    CAST(cell['start_date'] AS TIMESTAMP) AS start_date,
    CAST(cell['end_date'] AS TIMESTAMP) AS end_date,
    CAST(cell['progress'] AS DECIMAL(5, 2)) AS progress,
    defaulted
FROM $sound_offered_rows
WHERE table_name = 'projects'
