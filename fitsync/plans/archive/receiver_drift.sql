WITH exported AS (
    SELECT company_id, fiscal_code AS tax_code, row_id,
           json_extract_string(to_json({{payload_struct}}), '$.*') AS fields
    FROM ({{newest_exports}})
    WHERE fiscal_code <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY company_id, fiscal_code)
),
held AS (
    SELECT company_id, taxIdCode AS tax_code, run_id,
           json_extract_string(to_json(state), '$.*')[5:] AS fields
    FROM ({{receiver_state}}) state
),
compared AS (
    SELECT company_id, tax_code, row_id, run_id, len(list_filter(
        range(1, 19), lambda i: exported.fields[i] IS DISTINCT FROM held.fields[i]
    ))::INT AS unequal
    FROM exported FULL JOIN held USING (company_id, tax_code)
)
SELECT company_id, tax_code,
       CASE WHEN run_id IS NULL THEN 'never_accepted' WHEN row_id IS NULL THEN 'not_exported'
            WHEN unequal = 0 THEN 'in_sync' ELSE 'differs' END AS drift,
       row_id, run_id, CASE WHEN drift IN ('in_sync', 'differs') THEN unequal END AS differing_fields
FROM compared
