SELECT row_id, prescriptions, prescriptionsLimitations FROM ({{exports_as_sent}})
