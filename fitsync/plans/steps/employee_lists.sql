SELECT company_id, patient_id, risk_factors, risk_count, integrative_tests, test_count
FROM ({{current_visits}})
JOIN ({{visit_test_lists}}) ON examination_id = id
LEFT JOIN ({{duty_risk_lists}}) USING (duty_id)
