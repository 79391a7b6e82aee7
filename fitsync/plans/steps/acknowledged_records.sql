SELECT run_id, record_no, tax_code
FROM ({{sent_records}})
SEMI JOIN (SELECT * FROM ({{acknowledgement_table}}) WHERE success) USING (run_id, tax_code)
