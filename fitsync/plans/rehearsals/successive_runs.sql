-- Makes the runs one by one. It reads a table "offered" with each run's extract: company_id,
-- run_no, row_id, last_name, fiscal_code, _hash and broken (the receiver fails in that run).
WITH RECURSIVE extracts AS (
    SELECT company_id, run_no, broken, list(
        {'row_id': row_id, 'code': fiscal_code, 'hash': _hash, 'accepted': {{stand_in_accepts}}}
        ORDER BY {{surname_key}} NULLS FIRST, row_id
    ) AS all_rows
    FROM offered
    GROUP BY company_id, run_no, broken
),
runs AS (
    SELECT company_id, 0 AS run_no, broken, all_rows, all_rows AS pending, []::VARCHAR[] AS snapshot
    FROM extracts
    WHERE extracts.run_no = 1
    UNION ALL
    SELECT company_id, run_no, broken, all_rows, pending, list_distinct(snapshot || [
        sent.hash FOR sent IN pending[:20] IF sent.accepted AND NOT broken
    ])
    FROM (
        SELECT e.*, runs.snapshot,
               [r FOR r IN e.all_rows IF NOT list_contains(runs.snapshot, r.hash)] AS pending
        FROM runs JOIN extracts e ON e.company_id = runs.company_id AND e.run_no = runs.run_no + 1
    )
)
SELECT company_id, run_no::INT AS run_no, len(all_rows) AS total_rows, len(pending) AS changed_rows,
       pending[:20] AS sent, len(sent) AS sent_rows,
       len([r FOR r IN sent IF r.accepted AND NOT broken]) AS accepted_rows,
       len(list_distinct([[r.code] FOR r IN sent IF NOT r.accepted])) AS failed_codes,
       len([r FOR r IN all_rows IF NOT list_contains(snapshot, r.hash)]) AS pending_after,
       len(snapshot) AS snapshot_rows,
       CASE WHEN sent_rows = 0 THEN 'no_changes' WHEN broken THEN 'failed'
            WHEN failed_codes > 0 THEN 'partial_failure' ELSE 'success' END AS status
FROM runs
WHERE run_no > 0
