SELECT * EXCLUDE (company_id, patient_id) FROM ({{latest_record_extract}})
