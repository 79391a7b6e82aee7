WITH accepted AS (
    SELECT company_id, run_id, run_at, to_json({{logged_payload}})::VARCHAR AS fields
    FROM ({{sent_records}})
    WHERE outcome = 'accepted'
),
candidates AS (
    SELECT company_id, row_id, fiscal_code, {{record_fingerprint}} AS _hash,
           to_json({{payload_struct}})::VARCHAR AS fields
    FROM stored_rows
    WHERE kind = 'export'
)
SELECT company_id, _hash, row_id, fiscal_code, run_id, run_at AS accepted_at
FROM candidates JOIN accepted USING (company_id, fields)
QUALIFY row_number() OVER (PARTITION BY company_id, _hash ORDER BY row_id, run_at, run_id) = 1
