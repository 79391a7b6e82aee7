SELECT * FROM ({{employed_visits}}) WHERE eligible AND patient_exists AND company_id IS NOT NULL
