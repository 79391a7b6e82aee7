WITH all_rows AS (
    SELECT 'examinations' AS table_name, id, deleted_at, created_at AS entered FROM examinations
    UNION ALL
    SELECT 'examination_details', d.id, d.deleted_at, greatest(d.created_at, e.created_at)
    FROM examination_details d LEFT JOIN examinations e ON e.id = d.examination_id
    UNION ALL SELECT 'patients', id, deleted_at, NULL FROM patients
    UNION ALL SELECT 'assumptions', id, deleted_at, NULL FROM assumptions
    UNION ALL SELECT 'offices', id, deleted_at, NULL FROM offices
    UNION ALL SELECT 'duties', id, deleted_at, NULL FROM duties
    UNION ALL SELECT 'duty_has_risk', id, NULL, NULL FROM duty_has_risk
    UNION ALL SELECT 'risks', id, deleted_at, NULL FROM risks
    UNION ALL SELECT 'tests', id, deleted_at, NULL FROM tests
    UNION ALL SELECT 'users', id, deleted_at, NULL FROM users
), visible AS (
    SELECT load_no, visible_cut,
           unnest(['patients', 'offices', 'risks', 'tests', 'users', 'duties', 'duty_has_risk',
                   'assumptions', 'examinations', 'examination_details']) AS table_name
    FROM (VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2025-07-01'), (3, TIMESTAMP '2026-01-01'))
        loads (load_no, visible_cut)
)
SELECT load_no, visible.table_name, visible_cut, count(id) AS row_count,
       count(*) FILTER (deleted_at < visible_cut) AS deleted_rows, max(id) AS max_id
FROM visible
LEFT JOIN all_rows
  ON all_rows.table_name = visible.table_name AND coalesce(entered, '-infinity') < visible_cut
GROUP BY ALL
