WITH gifts AS (
    SELECT examination_id AS id, map_from_entries(list((column_name, donor_value))) AS given
    FROM ({{date_donors}})
    GROUP BY ALL
)
SELECT id AS examination_id, patient_id,
       if(map_contains(given, 'expiration_date'), given['expiration_date'], expiration_date)
           AS expiration_date,
       if(map_contains(given, 'transmission_date'), given['transmission_date'], transmission_date)
           AS transmission_date,
       if(map_contains(given, 'result_file_date'), given['result_file_date'], result_file_date)
           AS result_file_date
FROM ({{employed_visits}}) LEFT JOIN gifts USING (id)
