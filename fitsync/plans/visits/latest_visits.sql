SELECT * FROM ({{eligible_visits}})
QUALIFY row_number() OVER (PARTITION BY company_id, patient_id ORDER BY start_date DESC, id DESC) = 1
