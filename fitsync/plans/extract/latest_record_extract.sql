WITH described AS (
    SELECT names.*, p.surname AS last_name, p.name AS first_name, v.description AS tipologia,
           risks.risk_factors, tests.integrative_tests, v.result,
           v.prescription_to_company AS prescriptions, names.local_start AS last_visit_date,
           list_transform([filled.expiration_date], {{read_strict_date}})[1] AS expiration_date,
           list_transform([filled.transmission_date], {{read_strict_date}})[1]
               AS transmission_to_worker,
           transmission_to_worker AS transmission_to_employer,
           filled.result_file_date AS judgement_date,
           NULL::VARCHAR AS immuno_judgement, NULL::VARCHAR AS immuno_expiration
    FROM ({{current_visits}}) v
    JOIN patients p ON p.id = v.patient_id
    JOIN ({{visit_enrichment}}) names ON names.examination_id = v.id
    JOIN ({{visit_date_backfill}}) filled ON filled.examination_id = v.id
    JOIN ({{visit_test_lists}}) tests ON tests.examination_id = v.id
    LEFT JOIN ({{duty_risk_lists}}) risks ON risks.duty_id = v.duty_id
)
SELECT company_id, patient_id, {{record_fields}} FROM described
