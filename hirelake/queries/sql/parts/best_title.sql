coalesce(nullif(title_normalized, ''), title_raw)
