SELECT company_id, patient_id, id AS examination_id, assumption_id, office_id, start_date, result
FROM ({{current_visits}})
