WITH effort AS (
    SELECT company_id, project_id, cost
    FROM $task_changes_merge
    JOIN projects USING (project_id)
    JOIN employees USING (employee_id)
    JOIN departments USING (department_id)
)
SELECT company_id AS com_id, company_name AS com_name,
    CAST(count(DISTINCT project_id) AS INTEGER) AS project_counting,
    coalesce(sum(cost), 0) AS total_cost
FROM companies
LEFT JOIN effort USING (company_id)
GROUP BY ALL
