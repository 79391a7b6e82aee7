WITH resolved AS (
    SELECT run_id, company_id, compare_version, coalesce(compare_version, (
        SELECT first(written_version ORDER BY run_at DESC, run_id DESC)
        FROM sync_runs earlier
        WHERE earlier.company_id = run.company_id AND earlier.written_version IS NOT NULL
          AND (earlier.run_at, earlier.run_id) < (run.run_at, run.run_id)
    )) AS compared_to
    FROM (SELECT DISTINCT * FROM sync_runs) run
)
SELECT run_id, r.company_id, compared_to,
       CASE WHEN compared_to IS NULL THEN 'none'
            WHEN compare_version IS NULL THEN 'cursor' ELSE 'override' END AS baseline_source,
       count(row_id) AS snapshot_rows, count(DISTINCT _hash) FILTER (_hash <> '') AS distinct_hashes
FROM resolved r
LEFT JOIN stored_rows s ON kind = 'snapshot' AND s.company_id = r.company_id AND version = compared_to
GROUP BY ALL
