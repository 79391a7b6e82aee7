SELECT row_id, company_id, fiscal_code, _hash
FROM ({{newest_exports}}) ANTI JOIN ({{baseline_hashes}}) USING (company_id, _hash)
