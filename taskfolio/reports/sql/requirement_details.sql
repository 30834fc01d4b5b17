SELECT r.requirement_id, cu.customer_id AS cus_id, cu.first_name || ' ' || cu.last_name AS cus_name,
    r.requirement, r.fund, p.project_name, p.cost AS cost_total, g.progress
FROM projects p
JOIN $project_progress g USING (project_id)
JOIN requirements r USING (requirement_id)
JOIN customers cu USING (customer_id)
