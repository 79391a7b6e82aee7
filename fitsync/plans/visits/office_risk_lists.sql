WITH labels AS (
    SELECT office_id, {{label_key}} AS sort_key, min(description) AS label
    FROM (SELECT id AS duty_id, office_id FROM duties)
    JOIN duty_has_risk USING (duty_id)
    JOIN risks ON risks.id = risk_id
    GROUP BY ALL
)
SELECT offices.id AS office_id, company_id,
       string_agg(label, ', ' ORDER BY sort_key) AS risk_factors, count(label) AS risk_count
FROM offices LEFT JOIN labels ON labels.office_id = offices.id
GROUP BY offices.id, company_id
