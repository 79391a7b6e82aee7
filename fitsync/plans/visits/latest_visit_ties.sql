WITH last_instant AS (
    SELECT * FROM ({{eligible_visits}})
    QUALIFY rank() OVER (PARTITION BY company_id, patient_id ORDER BY start_date DESC) = 1
)
SELECT company_id, patient_id, start_date, count(*) AS tied_visits, max(id) AS chosen_examination_id,
       count(DISTINCT [result, expiration_date, prescription_to_company]) > 1 AS conflicting
FROM last_instant
GROUP BY ALL
HAVING count(*) > 1
