lambda text: CASE WHEN text >= '0001' AND regexp_full_match(
    text,
    '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
) THEN CAST(
    CASE WHEN regexp_matches(text, '[+-]..:..$') THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
         ELSE try_cast(text AS TIMESTAMP) END AS DATE
) END
