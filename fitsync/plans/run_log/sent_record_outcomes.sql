SELECT * EXCLUDE (entry) FROM ({{sent_records}})
