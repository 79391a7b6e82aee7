WITH lists AS (
    SELECT run_id, list(tax_code ORDER BY tax_code NULLS FIRST) AS codes
    FROM ({{failed_tax_codes}})
    GROUP BY run_id
)
SELECT run_id, coalesce(len(codes), 0) AS failed_codes,
       to_json(coalesce(codes, []))::VARCHAR AS failed_tax_codes
FROM ({{distinct_runs}}) LEFT JOIN lists USING (run_id)
WHERE answered
