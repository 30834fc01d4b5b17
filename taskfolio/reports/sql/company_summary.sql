SELECT c.call_id, co.company_id AS com_id, co.company_name AS com_name,
    CAST(totals.project_count AS INTEGER) AS project_counting, totals.cost_per_task AS total_cost
FROM report_calls c
JOIN companies co ON (co.company_id = c.argument
    OR lower(co.company_name) LIKE lower('%' || c.argument || '%') ESCAPE '\')
JOIN $company_cost_recheck totals USING (company_id)
WHERE c.report = 'company_summary'
