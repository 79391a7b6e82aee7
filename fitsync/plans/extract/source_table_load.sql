WITH all_rows AS (
    SELECT 'patients' AS table_name, id, deleted_at, false AS orphan FROM patients
    UNION ALL SELECT 'offices', id, deleted_at, false FROM offices
    UNION ALL SELECT 'risks', id, deleted_at, false FROM risks
    UNION ALL SELECT 'tests', id, deleted_at, false FROM tests
    UNION ALL SELECT 'users', id, deleted_at, false FROM users
    UNION ALL SELECT 'duties', id, deleted_at,
        office_id IS NOT NULL AND office_id NOT IN (SELECT id FROM offices)
    FROM duties
    UNION ALL SELECT 'duty_has_risk', id, NULL,
        duty_id NOT IN (SELECT id FROM duties) OR risk_id NOT IN (SELECT id FROM risks)
    FROM duty_has_risk
    UNION ALL SELECT 'assumptions', id, deleted_at,
        office_id NOT IN (SELECT id FROM offices) OR patient_id NOT IN (SELECT id FROM patients)
        OR (duty_id IS NOT NULL AND duty_id NOT IN (SELECT id FROM duties))
    FROM assumptions
    UNION ALL SELECT 'examinations', id, deleted_at,
        assumption_id NOT IN (SELECT id FROM assumptions) OR user_id NOT IN (SELECT id FROM users)
    FROM examinations
    UNION ALL SELECT 'examination_details', id, deleted_at,
        examination_id NOT IN (SELECT id FROM examinations) OR test_id NOT IN (SELECT id FROM tests)
    FROM examination_details
),
names AS (
    SELECT unnest(['patients', 'offices', 'risks', 'tests', 'users', 'duties', 'duty_has_risk',
                   'assumptions', 'examinations', 'examination_details']) AS table_name
)
SELECT table_name, count(id) AS row_count, count(deleted_at) AS deleted_rows,
       count(*) FILTER (orphan) AS orphan_rows, min(id) AS min_id, max(id) AS max_id
FROM names LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
