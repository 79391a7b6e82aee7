WITH answers AS (
    SELECT run_id, tax_code, company_id, count(*) FILTER (success) AS successes,
           count(*) FILTER (NOT success) AS failures
    FROM ({{acknowledgement_table}})
    GROUP BY ALL
),
sent AS (SELECT run_id, tax_code, count(*) AS records FROM ({{sent_record_outcomes}}) GROUP BY ALL)
SELECT run_id, tax_code, company_id,
       CASE WHEN records IS NULL THEN 'never_sent'
            WHEN successes * failures > 0 THEN 'contradicting'
            WHEN records > 1 AND successes > 0 THEN 'shared_code'
            WHEN successes + failures > records THEN 'repeated' END AS anomaly,
       coalesce(records, 0) AS sent_records, successes, failures
FROM answers LEFT JOIN sent USING (run_id, tax_code)
WHERE anomaly IS NOT NULL
