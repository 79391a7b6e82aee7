SELECT company_id, patient_id, column_name, examination_id, donor_id, donor_value, donor_deleted,
       donor_unreleased, donor_other_company
FROM ({{latest_visit_per_employee}}) JOIN ({{date_donors}}) USING (examination_id)
