SELECT company_id, patient_id, {{record_fingerprint}} AS _hash FROM ({{latest_record_extract}})
