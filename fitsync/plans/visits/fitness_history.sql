WITH instants AS (
    SELECT * FROM ({{eligible_visits}})
    QUALIFY id = max(id) OVER (PARTITION BY company_id, patient_id, start_date)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, patient_id ORDER BY start_date)
            - row_number() OVER (PARTITION BY company_id, patient_id, result ORDER BY start_date)
              AS island
    FROM instants
)
SELECT company_id, patient_id, min(start_date) AS valid_from,
       lead(min(start_date)) OVER (PARTITION BY company_id, patient_id ORDER BY min(start_date))
           AS valid_to,
       result, count(*) AS visits, arg_max(id, start_date) AS last_examination_id
FROM islands
GROUP BY company_id, patient_id, result, island
