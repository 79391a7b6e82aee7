SELECT company_id, patient_id, last_name,
       row_number() OVER (PARTITION BY company_id ORDER BY {{surname_key}}, patient_id) AS row_position
FROM ({{latest_record_extract}})
