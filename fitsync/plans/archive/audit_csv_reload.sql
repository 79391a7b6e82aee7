SELECT company_id, version, {{record_fields}}
FROM (
    SELECT company_id, version, base_periodicity, expiration_date, transmission_to_worker,
           transmission_to_employer, date_trunc('millisecond', last_visit_date) AS last_visit_date,
           nullif(COLUMNS(* EXCLUDE (
               row_id, company_id, version, base_periodicity, expiration_date,
               transmission_to_worker, transmission_to_employer, last_visit_date
           )), '')
    FROM stored_rows
    WHERE kind = 'export'
)
