WITH views AS (
    SELECT row_id, struct_pack({{record_fields}}) AS content, {{payload_struct}} AS sent,
           [company_name, office_location] AS unsent
    FROM stored_rows
)
SELECT pending.row_id, company_id, fiscal_code, held.row_id AS held_row_id,
       CASE WHEN a.unsent IS DISTINCT FROM b.unsent THEN 'unsent_field'
            WHEN a.content IS DISTINCT FROM b.content THEN 'formatting'
            ELSE 'stored_hash' END AS cause
FROM ({{pending_changes}}) pending
JOIN ({{held_rows}}) held USING (company_id, fiscal_code)
JOIN views a ON a.row_id = pending.row_id
JOIN views b ON b.row_id = held.row_id
WHERE a.sent IS NOT DISTINCT FROM b.sent
