SELECT duties.id AS duty_id, risks.description
FROM duties LEFT JOIN (duty_has_risk JOIN risks ON risks.id = risk_id) ON duty_id = duties.id
