SELECT d.id, d.examination_id, d.test_id, t.description
FROM examination_details d JOIN tests t ON t.id = d.test_id
WHERE d.deleted_at IS NULL AND {{is_integrative}}
