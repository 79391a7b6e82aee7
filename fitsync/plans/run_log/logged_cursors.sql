SELECT DISTINCT company_id, written_version AS version, run_at, run_id
FROM sync_runs
WHERE written_version IS NOT NULL
QUALIFY rank() OVER (PARTITION BY company_id ORDER BY run_at DESC, run_id DESC) = 1
