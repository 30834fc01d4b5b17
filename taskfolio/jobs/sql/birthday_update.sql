WITH birthdays AS (
    SELECT * FROM person_changes WHERE birthday IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, person_id ORDER BY seq DESC) = 1
), jobs AS (
    SELECT * FROM person_changes WHERE job IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, person_id ORDER BY seq DESC) = 1
), updated AS (
    SELECT table_name, person_id, coalesce(birthdays.birthday, people.birthday) AS birthday,
        coalesce(jobs.job, people.job) AS job,
        coalesce(CAST(birthdays.changed_at AS DATE), DATE '2025-02-28') AS age_date
    FROM $all_people people
    LEFT JOIN birthdays USING (table_name, person_id)
    LEFT JOIN jobs USING (table_name, person_id)
)
SELECT *,
    CAST(date_part('year', age(age_date::TIMESTAMP, birthday::TIMESTAMP)) AS INTEGER) AS age
FROM updated
