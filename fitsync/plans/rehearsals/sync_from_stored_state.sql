WITH cursors AS ({{logged_cursors}}),
baseline AS (
    SELECT * FROM stored_rows SEMI JOIN cursors USING (company_id, version) WHERE kind = 'snapshot'
),
exported AS ({{newest_exports}}),
pending AS (
    SELECT row_id, {{sending_position}} <= 20 AS sent
    FROM exported ANTI JOIN baseline USING (company_id, _hash)
),
counts AS (
    SELECT company_id, count(*) AS total_rows, count(sent) AS changed_rows,
           count(*) FILTER (sent) AS sent_rows,
           count(DISTINCT [fiscal_code]) FILTER (sent AND NOT {{stand_in_accepts}}) AS failed_codes,
           count(DISTINCT _hash) FILTER (sent AND {{stand_in_accepts}}) AS gained
    FROM exported LEFT JOIN pending USING (row_id)
    GROUP BY company_id
)
SELECT company_id, version AS compared_to,
       CASE WHEN sent_rows = 0 THEN 'no_changes'
            WHEN failed_codes > 0 THEN 'partial_failure' ELSE 'success' END AS status,
       total_rows, changed_rows, sent_rows, failed_codes,
       gained + (SELECT count(*) FROM baseline b
                 WHERE b.company_id = counts.company_id AND (b._hash <> '' OR sent_rows = 0))
           AS snapshot_rows
FROM counts LEFT JOIN cursors USING (company_id)
