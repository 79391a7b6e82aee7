SELECT company_id, patient_id, mansione, base_periodicity, medico_competente, company_name,
       office_location
FROM ({{visit_enrichment}}) SEMI JOIN ({{latest_visit_per_employee}}) USING (examination_id)
