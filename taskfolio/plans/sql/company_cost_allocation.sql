WITH shares AS (
    SELECT project_id, company_id, cost, CAST(abs(cost) * 100 AS HUGEINT) AS cents,
        count(*) AS task_count, sum(count(*)) OVER (PARTITION BY project_id) AS total
    FROM $linked_tasks
    GROUP BY project_id, company_id, cost
), floors AS (
    SELECT *, cents * task_count // total AS share,
        row_number() OVER (
            PARTITION BY project_id ORDER BY cents * task_count % total DESC, company_id
        ) AS place
    FROM shares
), leftovers AS (
    SELECT *, cents - sum(share) OVER (PARTITION BY project_id) AS leftover FROM floors
)
SELECT project_id, company_id, task_count,
    CAST(CAST(sign(cost) * (share + (place <= leftover)::INTEGER) AS DECIMAL(21, 0)) * 0.01
        AS DECIMAL(19, 2)) AS allocated_cost
FROM leftovers
