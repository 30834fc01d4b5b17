SELECT table_name, person_id, birthday,
    CAST(date_part('year', age(TIMESTAMP '2025-02-28', birthday::TIMESTAMP)) AS INTEGER)
        AS stored_age,
    CAST(date_part('year', age(TIMESTAMP '2025-06-01', birthday::TIMESTAMP)) AS INTEGER) AS age
FROM $all_people
WHERE stored_age <> age
