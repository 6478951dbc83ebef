WITH tagged_records AS MATERIALIZED (
    SELECT f.*, row_number() OVER (ORDER BY run_id, response_id, item_no) AS arrival,
        'remoteok' AS source_platform, NULL::VARCHAR AS company_domain, location_city AS location_raw,
        'remote' AS work_modality, 'full_time' AS employment_type, NULL::VARCHAR AS seniority_level,
        'USD' AS salary_currency, CASE WHEN salary_min <> 0 THEN 'posted' END AS salary_source
    FROM {{feed_remoteok}} f
    SEMI JOIN {{filter_by_tags}} USING (response_id, item_no)
    JOIN feed_responses USING (response_id)
)
SELECT source_id, title_normalized, title_family, seniority_level, company_name, location_country,
    salary_min, salary_max, posted_at, skill_names AS skills
FROM {{titled: {{loaded: tagged_records}}}}
WHERE outcome = 'inserted'
