WITH cursors AS ({{logged_cursors}}),
baseline AS (
    SELECT * FROM stored_rows SEMI JOIN cursors USING (company_id, version) WHERE kind = 'snapshot'
),
sent AS (
    SELECT * FROM ({{newest_exports}}) ANTI JOIN baseline USING (company_id, _hash)
    QUALIFY {{sending_position}} <= 20
),
handed_over AS (
    SELECT company_id, _hash, false AS is_new FROM baseline
    WHERE _hash <> '' OR company_id NOT IN (SELECT company_id FROM sent)
    UNION ALL
    SELECT DISTINCT company_id, _hash, true FROM sent WHERE {{stand_in_accepts}}
)
SELECT company_id, _hash, version AS imported_version, count(*) AS copies, is_new
FROM handed_over LEFT JOIN cursors USING (company_id)
GROUP BY ALL
