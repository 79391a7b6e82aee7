WITH sent AS ({{sent_record_outcomes}})
SELECT run_id, tax_code, company_id, 'rejected' AS reason,
       EXISTS (SELECT 1 FROM sent WHERE sent.run_id = ack.run_id AND sent.tax_code = ack.tax_code)
           AS was_sent
FROM ({{acknowledgement_table}}) ack
WHERE NOT success
UNION
SELECT run_id, tax_code, company_id, 'unanswered', true FROM sent WHERE outcome = 'unanswered'
