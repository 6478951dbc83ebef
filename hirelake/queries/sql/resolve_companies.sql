WITH known_companies AS (SELECT * FROM companies)
SELECT arrival, matched_by, CASE WHEN matched_by <> 'new' THEN company_id END AS stored_id,
    CASE WHEN matched_by = 'new'
        THEN {{trimmed: first(company_name) OVER (PARTITION BY company_id ORDER BY arrival)}}
        ELSE stored_name END AS company_name
FROM {{matched: {{records}}}}
