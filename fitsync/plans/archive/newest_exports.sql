SELECT * REPLACE ({{record_fingerprint}} AS _hash)
FROM stored_rows
WHERE kind = 'export'
QUALIFY version = max(version) OVER (PARTITION BY company_id)
