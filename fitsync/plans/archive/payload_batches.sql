SELECT company_id, batch_no, count(*)::INT AS record_count,
       to_json({
           'executionId': company_id || '-' || batch_no,
           'employeeDataList': list({{payload_struct}} ORDER BY row_position)
       })::VARCHAR AS request_body
FROM (SELECT *, ceil(row_position / 20)::INT AS batch_no FROM ({{pending_in_order}}))
GROUP BY company_id, batch_no
