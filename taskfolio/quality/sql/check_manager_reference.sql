SELECT row_id, batch_id, row_key AS employee_id, value AS manager_id
FROM $unmet_references
WHERE column_name = 'manager_id'
