SELECT c.call_id, d.* EXCLUDE (requirement_id)
FROM report_calls c
JOIN $requirement_details d ON (d.cus_id = c.argument
    OR lower(d.cus_name) LIKE lower('%' || c.argument || '%') ESCAPE '\')
WHERE c.report = 'customer_details'
