WITH attempts AS (
    SELECT DISTINCT company_id, coalesce(tax_code, '') AS tax_code, run_id, run_at, outcome
    FROM ({{sent_record_outcomes}})
)
SELECT *, (
    SELECT first(run_id ORDER BY run_at, run_id) FROM attempts later
    WHERE later.company_id = a.company_id AND later.tax_code = a.tax_code
      AND later.outcome = 'accepted' AND (later.run_at, later.run_id) >= (a.run_at, a.run_id)
) AS accepting_run
FROM attempts a
