WITH funds AS (
    SELECT customer_id, count(*) AS n, sum(fund) AS total FROM requirements GROUP BY customer_id
), costs AS (
    SELECT customer_id, count(*) AS n, sum(cost) AS total
    FROM projects JOIN requirements USING (requirement_id)
    GROUP BY customer_id
), effort AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'Complete') AS done,
        count(*) FILTER (finish_time <= end_date) AS in_time
    FROM tasks JOIN projects USING (project_id) JOIN requirements USING (requirement_id)
    GROUP BY customer_id
)
SELECT customer_id,
    coalesce(funds.n, 0) AS requirement_count, coalesce(funds.total, 0) AS total_fund,
    coalesce(costs.n, 0) AS project_count, coalesce(costs.total, 0) AS total_cost,
    coalesce(effort.n, 0) AS task_count, coalesce(effort.n - in_time, 0) AS late_count,
    CAST(coalesce((20000 * done + effort.n) // nullif(2 * effort.n, 0), 0) * 0.01
        AS DECIMAL(5, 2)) AS progress
FROM customers
LEFT JOIN funds USING (customer_id)
LEFT JOIN costs USING (customer_id)
LEFT JOIN effort USING (customer_id)
