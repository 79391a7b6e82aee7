SELECT company_id, patient_id, expiration_date, transmission_date, result_file_date
FROM ({{latest_visit_per_employee}}) JOIN ({{visit_date_backfill}}) USING (examination_id, patient_id)
