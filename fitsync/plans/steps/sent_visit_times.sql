SELECT row_id, last_visit_date, lastVisitDateTime FROM ({{exports_as_sent}})
