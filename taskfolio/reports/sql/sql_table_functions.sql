-- The example calls stand in for the saved ones.
WITH report_calls (call_id, report, search_by, argument) AS (
    VALUES (1, 'customer_details', NULL, 'Alex'), (2, 'timeliness_search', 'Name', 'Emma'),
        (3, 'employee_tasks', NULL, 'E13'), (4, 'employee_projects', NULL, 'E1'),
        (5, 'manager_projects', NULL, 'E10'), (6, 'company_summary', NULL, 'CO1'),
        (7, 'company_projects', NULL, 'CO11')
)
SELECT 'requirement_details' AS report,
    [cus_id, cus_name, requirement, fund::TEXT, project_name, cost_total::TEXT, progress::TEXT]
        AS cells
FROM $requirement_details WHERE requirement_id = 'R2'
UNION ALL
SELECT 'customer_details',
    [cus_id, cus_name, requirement, fund::TEXT, project_name, cost_total::TEXT, progress::TEXT]
FROM $customer_details
UNION ALL
SELECT 'task_timeliness', [task_name, status] FROM $task_timeliness WHERE task_id = 'T1'
UNION ALL
SELECT 'employee_timeliness', [task_name, status]
FROM $employee_timeliness WHERE employee_id = 'E13'
UNION ALL
SELECT 'timeliness_search', [emp_id, emp_name, task_name, status] FROM $timeliness_search_by_name
UNION ALL
SELECT 'employee_tasks', [emp_id, emp_name, job, manager_name, task_name, task_status]
FROM $employee_tasks
UNION ALL
SELECT 'employee_projects',
    [employee_id, employee_name, job, manager_name, project_name, cost::TEXT, progress::TEXT]
FROM $employee_projects
UNION ALL
SELECT 'manager_projects', [manager_id, manager_name, job, project_name, cost::TEXT, progress::TEXT]
FROM $manager_projects
UNION ALL
SELECT 'company_summary', [com_id, com_name, project_counting::TEXT, total_cost::TEXT]
FROM $company_summary
UNION ALL
SELECT 'company_projects',
    [com_id, com_name, project_id, project_name, cost::TEXT,
        strftime(start_date, '%Y-%m-%d %H:%M:%S.%f'), strftime(end_date, '%Y-%m-%d %H:%M:%S.%f')]
FROM $company_projects
