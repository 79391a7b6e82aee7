SELECT row_number() OVER (ORDER BY {{surname_key}}, patient_id) AS row_position,
       * EXCLUDE (company_id)
FROM ({{latest_record_extract}})
WHERE company_id = 189
