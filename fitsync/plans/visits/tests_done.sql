SELECT v.patient_id, d.test_id, v.id, v.start_date
FROM examination_details d JOIN ({{employed_visits}}) v ON v.id = d.examination_id
WHERE d.deleted_at IS NULL AND v.deleted_at IS NULL AND v.no_show = 0
