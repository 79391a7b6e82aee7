WITH entries AS (
    SELECT run_id, company_id, unnest(list) AS entry, generate_subscripts(list, 1) AS entry_no
    FROM (SELECT *, json_extract(response, '$.saveResultList[*]') AS list FROM ({{distinct_runs}}))
    WHERE answered
)
SELECT run_id, entry_no::INT AS entry_no, company_id, entry ->> '$.taxIdCode' AS tax_code,
       coalesce((entry -> '$.success')::VARCHAR IN ('true', '"true"'), false) AS success
FROM entries
WHERE json_type(entry, '$.taxIdCode') = 'VARCHAR' AND tax_code <> ''
