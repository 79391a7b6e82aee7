SELECT company_id, patient_id,
       array_to_string(list_transform(
           json_extract_string(to_json({{record_with_iso_dates}}), '$.*'),
           lambda field: CASE WHEN regexp_matches(field, '[\n\r,"]')
                              THEN '"' || replace(field, '"', '""') || '"'
                              ELSE coalesce(field, '') END
       ), ',') AS csv_record
FROM ({{latest_record_extract}})
