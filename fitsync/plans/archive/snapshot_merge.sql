WITH acknowledged AS (
    SELECT company_id, tax_code AS fiscal_code FROM ({{acknowledgement_table}}) WHERE success
)
SELECT row_id, company_id, fiscal_code, _hash, 'kept' AS origin
FROM ({{newest_snapshots}})
WHERE _hash <> ''
UNION ALL
SELECT min(row_id), company_id, fiscal_code, _hash, 'accepted'
FROM ({{pending_changes}}) SEMI JOIN acknowledged USING (company_id, fiscal_code)
GROUP BY ALL
