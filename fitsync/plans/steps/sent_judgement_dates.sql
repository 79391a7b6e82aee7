SELECT row_id, judgement_date, judgementDate FROM ({{exports_as_sent}})
