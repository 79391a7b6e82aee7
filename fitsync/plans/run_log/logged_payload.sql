from_json(entry, '{
    "firstName": "VARCHAR", "lastName": "VARCHAR", "taxIdCode": "VARCHAR", "jobTitle": "VARCHAR",
    "type": "VARCHAR", "visitFrequency": "INTEGER", "riskFactorsEvaluated": "VARCHAR",
    "additionalExaminations": "VARCHAR", "fitnessJudgement": "VARCHAR",
    "prescriptionsLimitations": "VARCHAR", "lastVisitDateTime": "VARCHAR",
    "fitnessExpirationDate": "VARCHAR", "immunologicalCoverageStatus": "VARCHAR",
    "immunologicalCoverageExpiration": "VARCHAR", "competentDoctor": "VARCHAR",
    "sentToWorkerDate": "VARCHAR", "sentToEmployerDate": "VARCHAR", "judgementDate": "VARCHAR"
}')
