-- Every employee takes the lowest label on any of their projects, until no label falls.
WITH RECURSIVE links AS MATERIALIZED $assignments,
labels (employee_id, group_id, fell) AS (
    SELECT employee_id, employee_id, true FROM employees
    UNION ALL
    SELECT employee_id, min(lowest), min(lowest) < min(group_id)
    FROM (
        SELECT employee_id, group_id, min(group_id) OVER (PARTITION BY project_id) AS lowest,
            bool_or(fell) OVER () AS any_fell
        FROM labels JOIN links USING (employee_id)
    )
    WHERE any_fell
    GROUP BY employee_id
), members AS (
    SELECT employee_id, min(group_id) AS group_id FROM labels GROUP BY employee_id
), sizes AS (
    SELECT group_id, count(DISTINCT employee_id) AS group_size,
        count(DISTINCT project_id) AS project_count
    FROM members LEFT JOIN links USING (employee_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
