WITH funnel AS (
    SELECT o.company_id, a.patient_id, count(e.id) AS visits,
           count(e.id) FILTER (e.deleted_at IS NULL) AS live,
           count(e.id) FILTER (e.deleted_at IS NULL AND e.no_show = 0) AS attended,
           count(e.id) FILTER (e.deleted_at IS NULL AND e.no_show = 0 AND e.result <> '') AS judged
    FROM assumptions a
    JOIN offices o ON o.id = a.office_id
    JOIN patients p ON p.id = a.patient_id
    LEFT JOIN examinations e ON e.assumption_id = a.id
    GROUP BY ALL
)
SELECT company_id, patient_id,
       CASE WHEN visits = 0 THEN 'no_visit'
            WHEN live = 0 THEN 'all_deleted'
            WHEN attended = 0 THEN 'none_attended'
            WHEN judged = 0 THEN 'no_result'
            WHEN l.id IS NULL THEN 'not_released'
            WHEN l.employment_end IS NOT NULL THEN 'employment_ended'
            ELSE 'exported' END AS reason,
       visits, l.id AS examination_id
FROM funnel LEFT JOIN ({{latest_visits}}) l USING (company_id, patient_id)
