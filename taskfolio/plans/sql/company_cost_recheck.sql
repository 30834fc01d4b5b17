WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, project_id) AS nth FROM $linked_tasks
)
SELECT company_id, count(task_id) AS task_count, count(DISTINCT project_id) AS project_count,
    coalesce(sum(cost), 0) AS cost_per_task,
    coalesce(sum(cost) FILTER (nth = 1), 0) AS cost_per_project,
    coalesce(sum(cost) FILTER (nth > 1), 0) AS overstatement
FROM companies
LEFT JOIN numbered USING (company_id)
GROUP BY company_id
