SELECT company_id, tax_code, count(*) AS attempts,
       count(*) FILTER (outcome = 'rejected') AS rejected_attempts,
       min(run_at) AS first_failed_at, max(run_at) AS last_failed_at
FROM ({{attempts_with_next_acceptance}})
WHERE accepting_run IS NULL
GROUP BY ALL
HAVING count(*) >= 3
