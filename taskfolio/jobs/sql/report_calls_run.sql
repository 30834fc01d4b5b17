WITH by_id AS (
    SELECT 'requirement_details' AS report, requirement_id AS argument FROM $requirement_details
    UNION ALL SELECT 'task_timeliness', task_id FROM $task_timeliness
    UNION ALL SELECT 'employee_timeliness', employee_id FROM $employee_timeliness
), answers AS (
    SELECT call_id FROM report_calls JOIN by_id USING (report, argument)
    UNION ALL SELECT call_id FROM $customer_details
    UNION ALL SELECT call_id FROM $timeliness_search_by_id
    UNION ALL SELECT call_id FROM $timeliness_search_by_name
    UNION ALL SELECT call_id FROM $employee_tasks
    UNION ALL SELECT call_id FROM $employee_projects
    UNION ALL SELECT call_id FROM $manager_projects
    UNION ALL SELECT call_id FROM $company_summary
    UNION ALL SELECT call_id FROM $company_projects
)
SELECT call_id, report,
    CASE WHEN report = 'timeliness_search' AND search_by IN ('ID', 'Name') THEN 'ok'
        WHEN report IN ('requirement_details', 'customer_details', 'task_timeliness',
            'employee_timeliness', 'employee_tasks', 'employee_projects', 'manager_projects',
            'company_summary', 'company_projects') THEN 'ok'
        ELSE 'error'
    END AS outcome,
    if(outcome = 'ok', coalesce(found, 0), NULL) AS row_count
FROM report_calls
LEFT JOIN (SELECT call_id, count(*) AS found FROM answers GROUP BY call_id) USING (call_id)
