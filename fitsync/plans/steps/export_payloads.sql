SELECT row_id, company_id, unnest({{payload_struct}}) FROM ({{newest_exports}})
