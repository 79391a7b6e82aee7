SELECT company_id, fiscal_code, count(*) AS row_count,
       count(DISTINCT struct_pack({{record_fields}})) AS distinct_records,
       count(DISTINCT list_transform([last_name, first_name], {{collation_key}})) AS distinct_names,
       min(row_id) AS first_row_id
FROM ({{newest_exports}})
WHERE fiscal_code <> ''
GROUP BY company_id, fiscal_code
HAVING count(*) > 1
