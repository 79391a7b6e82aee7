WITH exported AS ({{newest_exports}})
SELECT row_id, 'missing_tax_code' AS problem, company_id, fiscal_code AS raw_value
FROM exported
WHERE coalesce(fiscal_code, '') = ''
UNION ALL
SELECT row_id, 'bad_judgement_date', company_id, judgement_date
FROM exported
WHERE judgement_date <> '' AND list_transform([judgement_date], {{read_utc_date}})[1] IS NULL
