WITH labels AS (
    SELECT duty_id, {{label_key}} AS sort_key, min(description) AS label
    FROM duty_has_risk JOIN risks ON risks.id = risk_id
    GROUP BY ALL
)
SELECT duties.id AS duty_id, string_agg(label, ', ' ORDER BY sort_key) AS risk_factors,
       count(label) AS risk_count
FROM duties LEFT JOIN labels ON labels.duty_id = duties.id
GROUP BY duties.id
