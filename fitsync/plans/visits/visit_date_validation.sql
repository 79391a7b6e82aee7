SELECT id AS examination_id, column_name, raw_value,
       CASE WHEN raw_value IN {{zero_dates}} THEN 'zero'
            WHEN raw_value = '' THEN 'empty' ELSE 'invalid' END AS problem
FROM examinations UNPIVOT (
    raw_value FOR column_name IN (release_date, expiration_date, transmission_date, result_file_date)
)
WHERE CASE column_name WHEN 'result_file_date' THEN list_transform([raw_value], {{read_utc_date}})[1]
      ELSE list_transform([raw_value], {{read_strict_date}})[1] END IS NULL
