SELECT company_id, 'dry_run' AS status, count(*) AS total_rows, least(count(*), 20) AS request_rows,
       to_json({
           'executionId': 'preview',
           'employeeDataList': list({{payload_struct}} ORDER BY {{surname_key}}, patient_id)[:20]
       })::VARCHAR AS request_body
FROM ({{latest_record_extract}})
GROUP BY company_id
