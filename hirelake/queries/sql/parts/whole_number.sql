try_cast(trunc(try_cast($x AS DOUBLE)) AS BIGINT)
