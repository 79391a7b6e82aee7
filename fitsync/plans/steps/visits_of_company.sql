SELECT id AS examination_id, office_id, patient_id, start_date
FROM ({{employed_visits}})
WHERE company_id = 189
