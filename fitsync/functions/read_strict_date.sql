lambda text: CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AND text >= '0001'
                  THEN try_cast(text AS DATE) END
