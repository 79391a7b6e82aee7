SELECT company_id, patient_id, unnest({{payload_struct}}) FROM ({{latest_record_extract}})
