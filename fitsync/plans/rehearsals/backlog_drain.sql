WITH RECURSIVE pending AS (SELECT *, {{stand_in_accepts}} AS accepted FROM ({{pending_in_order}})),
runs AS (
    SELECT company_id, 1 AS run_no,
           list({'row_id': row_id, 'hash': _hash, 'accepted': accepted} ORDER BY row_position) AS queue
    FROM pending
    GROUP BY company_id
    UNION ALL
    SELECT company_id, run_no + 1, [r FOR r IN queue IF NOT list_contains(cleared, r.hash)]
    FROM (SELECT *, [r.hash FOR r IN queue[:20] IF r.accepted] AS cleared FROM runs)
    WHERE len(cleared) > 0
),
sent AS (SELECT company_id, run_no, unnest(queue[:20], recursive := true) FROM runs),
fates AS (
    SELECT row_id, company_id,
           (SELECT min(run_no) FROM sent
            WHERE sent.company_id = p.company_id AND sent.hash = p._hash AND sent.accepted)
               AS cleared_in_run,
           (SELECT count(*) FROM sent WHERE sent.row_id = p.row_id)::INT AS times_sent
    FROM pending p
)
SELECT row_id, company_id,
       CASE WHEN cleared_in_run IS NOT NULL THEN 'cleared'
            WHEN times_sent > 0 THEN 'failing' ELSE 'blocked' END AS state,
       cleared_in_run, times_sent
FROM fates
