row_number() OVER (PARTITION BY company_id ORDER BY {{surname_key}} NULLS FIRST, row_id)
