WITH known_companies AS (SELECT * FROM companies)
SELECT arrival, {{content_hash}} AS content_hash
FROM {{matched: {{records}}}}
WHERE title_raw IS NOT NULL AND matched_by <> 'new'
