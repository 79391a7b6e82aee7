SELECT l.company_id, run_id AS last_run_id, l.run_at AS last_run_at,
       written_version AS current_version, status AS last_status, request_rows AS last_sent_rows,
       failed_codes AS last_failed_codes,
       CASE WHEN status <> 'no_changes' THEN status_code END AS last_status_code
FROM ({{run_ledger}}) l JOIN sync_runs USING (run_id)
WHERE NOT dry_run AND status <> 'failed'
QUALIFY row_number() OVER (PARTITION BY l.company_id ORDER BY l.run_at DESC, run_id DESC) = 1
