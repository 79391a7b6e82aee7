SELECT a.id AS assumption_id, duty_alias, description AS duty_description,
       CASE WHEN duty_alias IS NULL THEN description ELSE duty_alias END AS mansione
FROM assumptions a LEFT JOIN duties d ON d.id = duty_id
