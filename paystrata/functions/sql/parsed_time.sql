-- The column time_text, read as an ISO date or date-time, in UTC.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
        THEN try_cast(time_text AS TIMESTAMP)
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ))
END
