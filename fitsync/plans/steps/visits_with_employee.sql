SELECT id AS examination_id, assumption_id, office_id, company_id, patient_id
FROM ({{employed_visits}})
WHERE patient_exists AND company_id IS NOT NULL
