SELECT arrival, title_normalized, title_family, seniority_level
FROM {{titled: {{records}}}}
WHERE title_raw IS NOT NULL
