SELECT * FROM ({{latest_visits}}) WHERE employment_end IS NULL
