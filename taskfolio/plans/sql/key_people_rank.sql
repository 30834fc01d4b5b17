WITH RECURSIVE links AS MATERIALIZED $assignments,
edges AS MATERIALIZED (
    SELECT source, target, task_count / sum(task_count) OVER (PARTITION BY source) AS share
    FROM (
        SELECT 'e' || employee_id AS source, 'p' || project_id AS target, task_count FROM links
        UNION ALL
        SELECT 'p' || project_id, 'e' || employee_id, task_count FROM links
    )
), scores (node, score, iteration) AS (
    SELECT DISTINCT source, CAST(1 AS DOUBLE), 0 FROM edges
    UNION ALL
    SELECT target, 0.15 + 0.85 * sum(score * share), iteration + 1
    FROM scores JOIN edges ON source = node
    WHERE iteration < 20
    GROUP BY target, iteration
)
SELECT node[2:] AS employee_id, score FROM scores WHERE iteration = 20 AND node[1] = 'e'
