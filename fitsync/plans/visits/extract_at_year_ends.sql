WITH year_ends AS (SELECT make_date(y, 12, 31) AS as_of FROM range(2018, 2026) years(y)),
applying AS (
    SELECT * FROM year_ends JOIN ({{eligible_visits}}) ON start_date::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, company_id, patient_id ORDER BY start_date DESC, id DESC
    ) = 1
)
SELECT as_of, company_id, patient_id, id AS examination_id, result,
       (as_of - start_date::DATE)::INT AS age_days
FROM applying
WHERE employment_end IS NULL OR employment_end > as_of
