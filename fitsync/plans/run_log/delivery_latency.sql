SELECT accepting_run AS run_id, tax_code, company_id, count(*) AS attempts,
       min(run_at) AS first_sent_at, max(run_at) AS accepted_at,
       (epoch_us(max(run_at)) - epoch_us(min(run_at))) // 1000000 AS wait_seconds
FROM ({{attempts_with_next_acceptance}})
WHERE accepting_run IS NOT NULL
GROUP BY accepting_run, tax_code, company_id
