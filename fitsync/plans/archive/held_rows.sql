SELECT *, count(*) OVER (PARTITION BY company_id, fiscal_code) - 1 AS superseded_rows
FROM ({{newest_snapshots}})
WHERE fiscal_code <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY company_id, fiscal_code)
