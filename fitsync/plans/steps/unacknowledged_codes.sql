SELECT DISTINCT run_id, tax_code
FROM ({{sent_records}})
ANTI JOIN (SELECT * FROM ({{acknowledgement_table}}) WHERE success) USING (run_id, tax_code)
