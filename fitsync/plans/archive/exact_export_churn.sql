SELECT company_id, count(*) AS export_rows,
       count(DISTINCT (company_id, fiscal_code)) FILTER (fiscal_code <> '') AS employees,
       count(DISTINCT (company_id, {{record_fields}})) AS row_versions
FROM stored_rows
WHERE kind = 'export'
GROUP BY ROLLUP (company_id)
