WITH depths AS $management_chain,
workers AS $assignments,
teams AS (
    SELECT project_id, count(*) AS worker_count, count(depth) = count(*) AS all_end
    FROM workers JOIN depths USING (employee_id)
    GROUP BY project_id
), chains AS (
    SELECT * FROM $superiors UNION SELECT employee_id, employee_id FROM employees
), covering AS (
    SELECT project_id, manager_id, count(*) AS worker_count
    FROM workers JOIN chains USING (employee_id)
    GROUP BY ALL
)
SELECT project_id, worker_count, arg_max(manager_id, depth) FILTER (all_end) AS common_manager_id
FROM teams
LEFT JOIN covering USING (project_id, worker_count)
LEFT JOIN depths ON depths.employee_id = covering.manager_id
GROUP BY ALL
