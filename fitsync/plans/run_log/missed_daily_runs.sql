WITH runs AS (
    SELECT DISTINCT run_id, l.company_id, NOT dry_run AND status <> 'failed' AS completed,
           timezone('Europe/Rome', timezone('UTC', l.run_at))::DATE AS run_day
    FROM ({{run_ledger}}) l JOIN sync_runs USING (run_id)
),
due AS (
    SELECT company_id, unnest(
        generate_series(min(run_day), (SELECT max(run_day) FROM runs), INTERVAL 1 DAY)
    )::DATE AS run_day
    FROM runs
    GROUP BY company_id
),
missed AS (
    SELECT company_id, run_day, count(run_id) AS attempts,
           run_day - row_number() OVER (PARTITION BY company_id ORDER BY run_day)::INT AS island
    FROM due LEFT JOIN runs USING (company_id, run_day)
    GROUP BY company_id, run_day
    HAVING count(*) FILTER (completed) = 0
)
SELECT company_id, min(run_day) AS gap_start, max(run_day) AS gap_end, count(*)::INT AS gap_days,
       sum(attempts)::BIGINT AS attempted_runs
FROM missed
GROUP BY company_id, island
