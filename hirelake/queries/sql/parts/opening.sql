[
    coalesce({{trimmed: lower(company_name)}}, ''),
    lower({{clean_title: title_raw}}),
    coalesce(lower(location_city), ''),
    coalesce({{utc_day: posted_at}}::VARCHAR, '2026-01-01')
]
