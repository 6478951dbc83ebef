SELECT coalesce(min_by(h.country, h.hint_rank), 'US') FROM country_hints h
WHERE h.board = i.board AND lower({{trimmed: $x}}) = h.hint
