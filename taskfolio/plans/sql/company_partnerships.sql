WITH shares AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS owned
    FROM (SELECT DISTINCT company_id, project_id, cost FROM $linked_tasks)
)
SELECT a.company_id AS company_a, b.company_id AS company_b, count(*) AS shared_projects,
    sum(a.cost) AS shared_cost, count(*) / (a.owned + b.owned - count(*)) AS overlap
FROM shares a
JOIN shares b ON a.project_id = b.project_id AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.owned, b.owned
