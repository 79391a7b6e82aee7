SELECT row_id, company_id, version, {{record_fingerprint}} AS _hash
FROM stored_rows
WHERE kind = 'export'
