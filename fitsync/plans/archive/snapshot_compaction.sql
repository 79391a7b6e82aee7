SELECT company_id, fiscal_code, row_id, _hash, superseded_rows FROM ({{held_rows}})
