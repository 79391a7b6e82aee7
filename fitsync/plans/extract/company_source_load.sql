WITH sites AS (SELECT id FROM offices WHERE company_id = 189),
own AS (SELECT * FROM assumptions WHERE office_id IN (FROM sites)),
held AS (
    SELECT id, id NOT IN (SELECT id FROM own) AS other
    FROM assumptions WHERE patient_id IN (SELECT patient_id FROM own)
),
visits AS (SELECT e.*, other FROM examinations e JOIN held ON held.id = e.assumption_id),
details AS (
    SELECT * FROM examination_details WHERE examination_id IN (SELECT id FROM visits WHERE NOT other)
),
roles AS (SELECT id FROM duties WHERE id IN (SELECT duty_id FROM own)),
links AS (SELECT * FROM duty_has_risk WHERE duty_id IN (FROM roles))
SELECT 'offices' AS table_name, id, false AS other_company FROM sites
UNION ALL SELECT 'assumptions', id, other FROM held
UNION ALL SELECT 'patients', id, false FROM patients WHERE id IN (SELECT patient_id FROM own)
UNION ALL SELECT 'examinations', id, other FROM visits
UNION ALL SELECT 'examination_details', id, false FROM details
UNION ALL SELECT 'users', id, false FROM users
    WHERE id IN (SELECT user_id FROM visits WHERE NOT other)
UNION ALL SELECT 'tests', id, false FROM tests WHERE id IN (SELECT test_id FROM details)
UNION ALL SELECT 'duties', id, false FROM roles
UNION ALL SELECT 'duty_has_risk', id, false FROM links
UNION ALL SELECT 'risks', id, false FROM risks WHERE id IN (SELECT risk_id FROM links)
