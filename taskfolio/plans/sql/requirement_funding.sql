SELECT requirement_id, customer_id, fund, count(project_id) AS project_count,
    coalesce(sum(cost), 0) AS total_cost, fund - total_cost AS remaining,
    total_cost > fund AS over_budget
FROM requirements
LEFT JOIN projects USING (requirement_id)
GROUP BY requirement_id, customer_id, fund
