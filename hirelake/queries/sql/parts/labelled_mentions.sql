SELECT *,
    length(regexp_extract(lead_in, '^(?s:.*?)(required|must[ -]have|you (will|should|must) (have|know|be)'
        || '|strong (background|experience|knowledge|understanding|proficiency) in'
        || '|expertise in|proven experience with)')) AS required_end,
    length(regexp_extract(lead_in, '^(?s:.*?)(nice to have|nice-to-have|preferred|bonus|plus|familiarity'
        || '|exposure to|ideally|experience with .{0,30} is a (plus|bonus))')) AS preferred_end,
    preferred_end <= required_end AS is_required,
    [0.85, 0.80, 0.95][sign(required_end - preferred_end) + 2]::DOUBLE AS confidence_score
FROM {{mentions: $x}}
