SELECT company_id, year(start_date)::INT AS visit_year, count(*) AS visits,
       count(*) FILTER (local_start - INTERVAL 2 HOUR <> start_date) AS wrong_time,
       count(*) FILTER ((local_start - INTERVAL 2 HOUR)::DATE <> start_date::DATE) AS wrong_day
FROM ({{employed_visits}})
WHERE eligible AND company_id IS NOT NULL
GROUP BY ALL
