SELECT min(row_id) AS first_row_id, company_id, fiscal_code, min(version) AS first_version,
       max(version) AS last_version, count(*) AS sightings
FROM stored_rows
WHERE kind = 'export'
GROUP BY company_id, {{record_fields}}
