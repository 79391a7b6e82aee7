SELECT e.*, a.patient_id, a.office_id, a.duty_id, a.duty_alias, a.end_date AS employment_end,
       o.company_id, {{is_eligible}} AS eligible,
       a.patient_id IN (SELECT id FROM patients) AS patient_exists,
       timezone('Europe/Rome', timezone('UTC', e.start_date)) AS local_start
FROM examinations e
JOIN assumptions a ON a.id = e.assumption_id
LEFT JOIN offices o ON o.id = a.office_id
