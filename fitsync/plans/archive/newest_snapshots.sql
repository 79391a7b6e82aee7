SELECT * FROM stored_rows
WHERE kind = 'snapshot'
QUALIFY version = max(version) OVER (PARTITION BY company_id)
