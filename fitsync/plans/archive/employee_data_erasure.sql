WITH archived AS MATERIALIZED (
    SELECT row_id, company_id, kind,
           translate(trim(fiscal_code, ' '), {{ascii_letters}}) AS tax_code
    FROM stored_rows
), employees AS (
    SELECT company_id, tax_code FROM archived SEMI JOIN ({{vanished_employees}}) USING (row_id)
    WHERE tax_code <> ''
    EXCEPT
    SELECT company_id, tax_code FROM archived SEMI JOIN ({{newest_exports}}) USING (row_id)
), bodies AS MATERIALIZED (
    SELECT company_id, 'request' AS side, request_body AS body, request -> '$.employeeDataList' AS list
    FROM ({{distinct_runs}})
    UNION ALL
    SELECT company_id, 'response', response_body, response -> '$.saveResultList'
    FROM ({{distinct_runs}})
), found AS (
    SELECT company_id, tax_code, kind FROM archived
    UNION ALL
    SELECT company_id, translate(trim(entry ->> '$.taxIdCode', ' '), {{ascii_letters}}), side
    FROM (SELECT *, unnest(json_extract(list, '$[*]')) AS entry FROM bodies)
    WHERE json_type(entry, '$.taxIdCode') = 'VARCHAR'
    UNION ALL
    SELECT company_id, tax_code, 'unreadable' FROM bodies JOIN employees USING (company_id)
    WHERE json_type(list) IS DISTINCT FROM 'ARRAY'
      AND contains(translate(body, {{ascii_letters}}), tax_code)
)
SELECT company_id, tax_code,
       count(*) FILTER (kind = 'export') AS export_rows,
       count(*) FILTER (kind = 'snapshot') AS snapshot_rows,
       count(*) FILTER (kind = 'request') AS request_records,
       count(*) FILTER (kind = 'response') AS acknowledgements,
       count(*) FILTER (kind = 'unreadable') AS emptied_bodies
FROM employees LEFT JOIN found USING (company_id, tax_code)
GROUP BY ALL
