SELECT row_id, company_id, outcome, 1::BIGINT AS times_posted, outcome = 'accepted' AS in_snapshot
FROM ({{backlog_delivery}})
