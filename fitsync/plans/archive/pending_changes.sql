SELECT row_id, company_id, fiscal_code, _hash FROM ({{pending_in_order}})
