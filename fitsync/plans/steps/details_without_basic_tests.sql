SELECT id, examination_id, test_id, deleted_at FROM examination_details WHERE {{is_integrative}}
