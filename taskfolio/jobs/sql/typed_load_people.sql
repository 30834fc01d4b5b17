SELECT row_id, table_name, row_key AS person_id,
    cell['first_name'] AS first_name,
    cell['last_name'] AS last_name,
    cell['nationality'] AS nationality,
    cell['gender'] AS gender,
    CAST(cell['birthday'] AS DATE) AS birthday,
    CAST(date_part('year', age(date_trunc('day', sent_at), CAST(cell['birthday'] AS TIMESTAMP)))
        AS INTEGER) AS age,
    cell['job'] AS job,
    CAST(cell['salary'] AS DECIMAL(19, 2)) AS salary,
    cell['manager_id'] AS manager_id,
    cell['phone'] AS phone,
    cell['email'] AS email,
    cell['department_id'] AS department_id
FROM $sound_offered_rows
WHERE table_name IN ('customers', 'employees')
