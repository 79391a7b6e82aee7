SELECT DISTINCT company_id, _hash FROM ({{baseline_rows}}) WHERE _hash <> ''
