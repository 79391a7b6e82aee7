WITH accepted AS (
    SELECT run_id, count(*) AS n FROM ({{sent_record_outcomes}}) WHERE outcome = 'accepted' GROUP BY 1
),
failed AS (SELECT run_id, count(*) AS n FROM ({{failed_tax_codes}}) GROUP BY 1)
SELECT run_id, company_id, execution_id, run_at,
       CASE WHEN request_body IS NULL THEN 'no_changes'
            WHEN dry_run THEN 'dry_run'
            WHEN NOT answered THEN 'failed'
            WHEN failed.n > 0 THEN 'partial_failure'
            ELSE 'success' END AS status,
       len(json_extract(request, '$.employeeDataList[*]')) AS request_rows,
       coalesce(accepted.n, 0) AS accepted_rows, coalesce(failed.n, 0) AS failed_codes
FROM ({{distinct_runs}}) LEFT JOIN accepted USING (run_id) LEFT JOIN failed USING (run_id)
