WITH under AS (
    SELECT * FROM $superiors WHERE employee_id <> manager_id
), people AS (
    SELECT under.manager_id, count(*) AS subordinate_count, sum(salary) AS total_salary
    FROM under JOIN employees USING (employee_id)
    GROUP BY ALL
), effort AS (
    SELECT manager_id, count(*) AS tasks, count(DISTINCT project_id) AS projects
    FROM under JOIN tasks USING (employee_id) JOIN projects USING (project_id)
    GROUP BY ALL
)
SELECT people.*, coalesce(tasks, 0) AS task_count, coalesce(projects, 0) AS project_count
FROM people LEFT JOIN effort USING (manager_id)
