SELECT id AS examination_id, assumption_id, start_date, result
FROM examinations e
WHERE {{is_eligible}}
