SELECT c.call_id, co.company_id AS com_id, co.company_name AS com_name,
    w.project_id, w.project_name, w.cost, w.start_date, w.end_date
FROM report_calls c
JOIN companies co ON (co.company_id = c.argument
    OR lower(co.company_name) LIKE lower('%' || c.argument || '%') ESCAPE '\')
JOIN $linked_tasks w USING (company_id)
WHERE c.report = 'company_projects'
