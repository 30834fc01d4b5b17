-- A column has the same type and rules in every table that has it.
WITH declared (table_name, names) AS (VALUES
    ('customers', ['customer_id', 'first_name', 'last_name', 'nationality', 'gender', 'birthday',
        'age', 'job', 'phone', 'email']),
    ('requirements', ['requirement_id', 'requirement', 'fund', 'customer_id']),
    ('projects', ['project_id', 'project_name', 'cost', 'requirement_id', 'start_date', 'end_date',
        'progress']),
    ('companies', ['company_id', 'company_name', 'country', 'city', 'address', 'company_type']),
    ('departments', ['department_id', 'department_name', 'company_id']),
    ('employees', ['employee_id', 'first_name', 'last_name', 'nationality', 'gender', 'birthday',
        'age', 'job', 'salary', 'manager_id', 'phone', 'email', 'department_id']),
    ('tasks', ['task_id', 'task_name', 'accept_time', 'finish_time', 'status', 'project_id',
        'employee_id'])
)
SELECT table_name, names, column_name, column_name = names[1] AS is_key,
    column_name NOT IN ('manager_id', 'finish_time') AS required,
    CASE WHEN column_name = 'birthday' THEN 'date'
        WHEN column_name IN ('start_date', 'end_date', 'accept_time', 'finish_time') THEN 'time'
        WHEN column_name IN ('fund', 'cost', 'salary') THEN 'money'
        WHEN column_name = 'progress' THEN 'percent'
        ELSE 'text'
    END AS kind,
    CASE WHEN kind <> 'text' OR column_name = 'requirement' THEN NULL
        WHEN suffix(column_name, '_id') OR column_name = 'phone' THEN 10
        WHEN column_name IN ('address', 'status') THEN 20
        WHEN column_name = 'company_type' THEN 30
        ELSE 50
    END AS max_length,
    CASE WHEN is_key OR NOT suffix(column_name, '_id') THEN NULL
        WHEN column_name = 'manager_id' THEN 'employees'
        WHEN column_name = 'company_id' THEN 'companies'
        ELSE replace(column_name, '_id', 's')
    END AS parent
FROM (SELECT *, unnest(names) AS column_name FROM declared)
WHERE column_name <> 'age'
