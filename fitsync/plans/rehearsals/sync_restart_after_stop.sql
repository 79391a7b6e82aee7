SELECT DISTINCT company_id, _hash, fiscal_code, last_name
FROM ({{pending_in_order}})
WHERE row_position <= 20 AND {{stand_in_accepts}}
