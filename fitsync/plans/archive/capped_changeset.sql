SELECT company_id, row_position::INT AS row_position, row_id, last_name, fiscal_code,
       count(*) OVER (PARTITION BY company_id) AS changed_rows
FROM ({{pending_in_order}})
QUALIFY row_position <= 20
