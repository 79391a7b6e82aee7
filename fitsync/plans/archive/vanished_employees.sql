WITH exported AS ({{newest_exports}})
SELECT company_id, fiscal_code, row_id, last_name, first_name, result, (
    SELECT max(version) FROM stored_rows s
    WHERE s.kind = 'export' AND s.company_id = held.company_id AND s.fiscal_code = held.fiscal_code
) AS last_exported_version
FROM ({{held_rows}}) held ANTI JOIN exported USING (company_id, fiscal_code)
WHERE company_id IN (SELECT company_id FROM exported)
