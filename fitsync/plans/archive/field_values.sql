-- One row per stored row and record field.
SELECT row_id, unnest(json_keys(content)) AS field_name, unnest(range(20)) AS field_no,
       unnest(json_extract_string(content, '$.*')) AS value
FROM (SELECT row_id, to_json(struct_pack({{record_fields}})) AS content FROM stored_rows)
