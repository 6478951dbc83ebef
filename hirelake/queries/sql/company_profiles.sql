WITH counted AS (
    SELECT company_id, window_days, company_name, count(*) FILTER {{in_window}} AS postings
    FROM (SELECT *, unnest([30, 90, 365]) AS window_days FROM companies)
    LEFT JOIN job_postings USING (company_id)
    GROUP BY ALL
)
SELECT company_id, window_days, company_name, period,
    if(period IS NULL, postings, coalesce(total_postings, 0)) AS total_postings,
    coalesce(active_postings, 0) AS active_postings,
    if(period IS NULL, 0, hiring_velocity_score) AS hiring_velocity_score,
    coalesce(top_skills, []) AS top_skills, coalesce(top_roles, []) AS top_roles,
    median_salary_min, median_salary_max
FROM counted LEFT JOIN {{latest_signals}} USING (company_id, window_days)
