CASE
    WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:[\d.]+)?)?')
        THEN timezone('UTC', try_cast($x AS TIMESTAMP))
    WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast($x AS TIMESTAMPTZ)
END
