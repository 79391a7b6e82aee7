SELECT e.id AS examination_id, d.description
FROM examinations e LEFT JOIN ({{counted_details}}) d ON d.examination_id = e.id
