SELECT examination_id, integrative_tests,
       (SELECT count(*) FROM ({{counted_details}}) d WHERE d.examination_id = e.id) AS detail_rows
FROM ({{visit_test_lists}}) JOIN examinations e ON e.id = examination_id
WHERE {{is_eligible}}
