WITH listing AS (SELECT * FROM {{open_postings}} JOIN companies USING (company_id)),
matches AS (
    SELECT 1 AS request, company_id, company_name, industry, count(*) AS active_jobs
    FROM listing GROUP BY ALL
    UNION ALL
    SELECT 2, company_id, company_name, industry, count(*)
    FROM listing WHERE industry ILIKE '%software%' AND location_country = 'US' GROUP BY ALL
)
SELECT request,
    row_number() OVER (PARTITION BY request ORDER BY active_jobs DESC, company_name, company_id) AS rank,
    company_id, company_name, industry, active_jobs, hiring_velocity_score,
    coalesce(top_skills, []) AS top_skills, coalesce(top_roles, []) AS top_roles,
    count(*) OVER (PARTITION BY request) AS total_count
FROM matches LEFT JOIN (SELECT * FROM {{latest_signals}} WHERE window_days = 90) USING (company_id)
QUALIFY rank <= 50
