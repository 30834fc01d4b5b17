WITH surviving AS MATERIALIZED $task_changes_merge
SELECT * FROM (
    WITH tasks AS (SELECT * FROM surviving)
    SELECT call_id, report,
        [cus_id, cus_name, requirement, fund::TEXT, project_name, cost_total::TEXT, progress::TEXT]
            AS cells
    FROM report_calls JOIN $requirement_details ON requirement_id = argument
    WHERE report = 'requirement_details'
    UNION ALL
    SELECT call_id, 'customer_details',
        [cus_id, cus_name, requirement, fund::TEXT, project_name, cost_total::TEXT, progress::TEXT]
    FROM $customer_details
    UNION ALL
    SELECT call_id, 'employee_projects',
        [employee_id, employee_name, job, manager_name, project_name, cost::TEXT, progress::TEXT]
    FROM $employee_projects
    UNION ALL
    SELECT call_id, 'manager_projects',
        [manager_id, manager_name, job, project_name, cost::TEXT, progress::TEXT]
    FROM $manager_projects
)
