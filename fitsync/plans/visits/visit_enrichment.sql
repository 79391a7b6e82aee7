SELECT v.id AS examination_id, v.company_id, v.patient_id, p.fiscal_code,
       coalesce(v.duty_alias, d.description) AS mansione, d.base_periodicity,
       u.name || ' ' || u.surname AS medico_competente,
       o.business_name AS company_name, o.name AS office_location, v.local_start, v.eligible
FROM ({{employed_visits}}) v
JOIN patients p ON p.id = v.patient_id
JOIN offices o ON o.id = v.office_id
LEFT JOIN duties d ON d.id = v.duty_id
LEFT JOIN users u ON u.id = v.user_id
