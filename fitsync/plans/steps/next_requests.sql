SELECT company_id, least(count(*), 20)::INT AS record_count,
       to_json({
           'executionId': 'next',
           'employeeDataList': list({{payload_struct}} ORDER BY {{surname_key}} NULLS FIRST, row_id)[:20]
       })::VARCHAR AS request_body
FROM stored_rows SEMI JOIN ({{changed_since_cursor}}) USING (row_id)
GROUP BY company_id
