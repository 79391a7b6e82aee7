last_name, first_name, fiscal_code, mansione, tipologia, base_periodicity, risk_factors,
integrative_tests, result, prescriptions, last_visit_date, expiration_date, immuno_judgement,
immuno_expiration, medico_competente, transmission_to_worker, transmission_to_employer,
judgement_date, company_name, office_location
