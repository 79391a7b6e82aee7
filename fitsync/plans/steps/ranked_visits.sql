SELECT company_id, patient_id, id AS examination_id, start_date, employment_end
FROM ({{latest_visits}})
