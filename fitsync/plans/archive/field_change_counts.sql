WITH fields AS ({{field_values}}),
changed AS (
    SELECT company_id, a.field_name, a.value AS earlier, b.value AS later,
           count(*) OVER (PARTITION BY new_row_id) AS changed_together
    FROM ({{export_change_feed}})
    JOIN fields a ON a.row_id = old_row_id
    JOIN fields b ON b.row_id = new_row_id AND b.field_no = a.field_no
    WHERE a.value IS DISTINCT FROM b.value
)
SELECT company_id, field_name, count(*) AS changes, count(*) - count(earlier) AS from_null,
       count(*) - count(later) AS to_null, count(*) FILTER (changed_together = 1) AS sole_changes
FROM changed
GROUP BY ALL
