{
    'firstName': first_name,
    'lastName': last_name,
    'taxIdCode': fiscal_code,
    'jobTitle': mansione,
    'type': tipologia,
    'visitFrequency': base_periodicity,
    'riskFactorsEvaluated': risk_factors,
    'additionalExaminations': integrative_tests,
    'fitnessJudgement': result,
    'prescriptionsLimitations':
        CASE WHEN regexp_matches(prescriptions, '[^\t-\r\pZ\x{FEFF}]') THEN prescriptions
             ELSE '-' END,
    'lastVisitDateTime': strftime(last_visit_date - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.%gZ'),
    'fitnessExpirationDate': expiration_date::VARCHAR,
    'immunologicalCoverageStatus': immuno_judgement,
    'immunologicalCoverageExpiration': immuno_expiration,
    'competentDoctor': medico_competente,
    'sentToWorkerDate': transmission_to_worker::VARCHAR,
    'sentToEmployerDate': transmission_to_employer::VARCHAR,
    'judgementDate': list_transform([judgement_date], {{read_utc_date}})[1]::VARCHAR
}
