SELECT company_id, patient_id, id AS examination_id, start_date, result, eligible_visits,
       employment_end IS NULL AS active
FROM ({{latest_visits}})
JOIN (
    SELECT company_id, patient_id, count(*) AS eligible_visits FROM ({{eligible_visits}}) GROUP BY ALL
) USING (company_id, patient_id)
