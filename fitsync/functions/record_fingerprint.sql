sha1(array_to_string(list_transform(
    regexp_extract_all(to_json({{record_with_iso_dates}})::VARCHAR, '\\u....|\\.|[^\\]+'),
    lambda piece: CASE WHEN starts_with(piece, '\u') THEN lower(piece) ELSE piece END
), ''))
