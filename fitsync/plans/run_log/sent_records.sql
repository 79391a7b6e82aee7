WITH records AS (
    SELECT run_id, company_id, run_at, unnest(list) AS entry,
           generate_subscripts(list, 1)::INT AS record_no
    FROM (SELECT *, json_extract(request, '$.employeeDataList[*]') AS list FROM ({{distinct_runs}}))
    WHERE answered
),
verdicts AS (
    SELECT run_id, tax_code, if(bool_or(success), 'accepted', 'rejected') AS verdict
    FROM ({{acknowledgement_table}})
    GROUP BY ALL
)
SELECT run_id, record_no, company_id, run_at, tax_code, coalesce(verdict, 'unanswered') AS outcome,
       entry
FROM (SELECT *, entry ->> '$.taxIdCode' AS tax_code FROM records)
LEFT JOIN verdicts USING (run_id, tax_code)
