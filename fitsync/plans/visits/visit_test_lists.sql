WITH labels AS (
    SELECT examination_id, {{label_key}} AS sort_key, min(description) AS label
    FROM ({{counted_details}})
    GROUP BY ALL
)
SELECT e.id AS examination_id, string_agg(label, ', ' ORDER BY sort_key) AS integrative_tests,
       count(label) AS test_count
FROM examinations e LEFT JOIN labels ON labels.examination_id = e.id
GROUP BY e.id
