SELECT test_id, year(start_date)::INT AS visit_year, count(*) AS detail_rows,
       count(DISTINCT patient_id) AS people
FROM ({{tests_done}})
GROUP BY GROUPING SETS ((test_id, visit_year), (test_id))
