SELECT run_id, company_id, execution_id, run_at, status_code,
       CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code // 100 <> 2 THEN 'bad_status'
            WHEN json_valid(response_body) THEN 'no_list'
            ELSE 'invalid_json' END AS reason
FROM ({{distinct_runs}})
WHERE NOT dry_run AND NOT answered AND request_body IS NOT NULL
