WITH alone AS (
    SELECT * FROM ({{newest_exports}})
    QUALIFY count(*) OVER (PARTITION BY company_id, fiscal_code) = 1
),
fields AS ({{field_values}})
SELECT alone.row_id, company_id, fiscal_code, held.row_id AS held_row_id,
       string_agg(a.field_name, ',' ORDER BY a.field_no) AS differing_fields
FROM alone
JOIN ({{held_rows}}) held USING (company_id, fiscal_code)
JOIN fields a ON a.row_id = alone.row_id
JOIN fields b ON b.row_id = held.row_id AND b.field_no = a.field_no
WHERE a.value IS DISTINCT FROM b.value AND alone.row_id NOT IN (SELECT row_id FROM ({{pending_changes}}))
GROUP BY ALL
