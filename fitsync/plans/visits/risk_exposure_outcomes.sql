WITH labelled AS (
    SELECT id AS risk_id, min(description) OVER (PARTITION BY {{label_key}}) AS risk_label FROM risks
),
exposures AS (
    SELECT duty_id, risk_label FROM duty_has_risk JOIN labelled USING (risk_id)
    WHERE duty_id IN (SELECT id FROM duties)
)
SELECT company_id, risk_label, result, count(DISTINCT patient_id) AS employees
FROM ({{current_visits}}) LEFT JOIN exposures USING (duty_id)
GROUP BY ALL
