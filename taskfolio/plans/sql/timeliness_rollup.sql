SELECT CASE grouping(company_id, department_id)
        WHEN 0 THEN 'department' WHEN 1 THEN 'company' ELSE 'all'
    END AS level,
    company_id, department_id, count(*) AS task_count, count(*) FILTER (late) AS late_count,
    count(DISTINCT project_id) AS project_count,
    CAST((20000 * late_count + task_count) // (2 * nullif(task_count, 0)) * 0.01
        AS DECIMAL(5, 2)) AS late_pct
FROM $linked_tasks
GROUP BY ROLLUP (company_id, department_id)
