SELECT row_id, company_id, version, if(_hash <> '', 'mismatch', 'missing') AS problem,
       _hash AS old_hash, {{record_fingerprint}} AS new_hash
FROM stored_rows
WHERE kind = 'snapshot' AND _hash IS DISTINCT FROM new_hash
