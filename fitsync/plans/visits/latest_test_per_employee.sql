SELECT patient_id, test_id, first(done.id ORDER BY start_date DESC, done.id DESC) AS examination_id,
       max(start_date)::DATE AS last_done, count(DISTINCT done.id) AS visits,
       CASE WHEN periodicity BETWEEN 1 AND 1200
            THEN (max(start_date) + to_months(periodicity))::DATE END AS due_date
FROM ({{tests_done}}) done JOIN tests ON tests.id = test_id
GROUP BY patient_id, test_id, periodicity
