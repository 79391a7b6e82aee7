SELECT company_id, timezone('Europe/Rome', timezone('UTC', run_at))::DATE AS run_day,
       count(*) AS runs, count(*) FILTER (status = 'failed') AS failed_runs,
       count(*) FILTER (status = 'partial_failure') AS partial_runs,
       count(*) FILTER (status = 'success') AS success_runs,
       sum(accepted_rows)::BIGINT AS accepted_rows, sum(failed_codes)::BIGINT AS failed_codes
FROM ({{run_ledger}})
GROUP BY ALL
