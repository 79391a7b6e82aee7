SELECT *,
       if(json_valid(request_body), request_body, 'null')::JSON AS request,
       if(json_valid(response_body), response_body, 'null')::JSON AS response,
       coalesce(NOT dry_run AND status_code BETWEEN 200 AND 299
                AND json_type(response, '$.saveResultList') = 'ARRAY', false) AS answered
FROM (SELECT DISTINCT * FROM sync_runs)
