SELECT id AS examination_id,
       CASE WHEN expiration_date NOT IN {{zero_dates}} THEN expiration_date END AS expiration_date,
       CASE WHEN transmission_date NOT IN {{zero_dates}} THEN transmission_date END AS transmission_date,
       CASE WHEN result_file_date NOT IN {{zero_dates}} THEN result_file_date END AS result_file_date
FROM examinations
