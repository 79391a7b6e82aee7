SELECT id AS examination_id, start_date,
       timezone('Europe/Rome', timezone('UTC', start_date)) AS local_start
FROM examinations
