SELECT company_id, patient_id, last(id ORDER BY start_date, id) AS examination_id,
       last(employment_end IS NULL ORDER BY start_date, id) AS stays,
       bool_or(employment_end IS NULL) AS has_open_visit
FROM ({{eligible_visits}})
GROUP BY ALL
