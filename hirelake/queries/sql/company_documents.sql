SELECT company_id, company_name, total_postings, active_postings, hiring_velocity_score, top_skills,
    top_roles,
    CASE WHEN median_salary_min <> 0 OR median_salary_max <> 0
        THEN struct_pack(median_min := median_salary_min, median_max := median_salary_max, currency := 'USD')
    END AS salary_benchmarks,
    coalesce(trend, []) AS trend
FROM {{company_profiles}}
LEFT JOIN (
    SELECT company_id, list(struct_pack(month_start, postings) ORDER BY month_start) AS trend
    FROM {{company_monthly_trend}} GROUP BY company_id
) USING (company_id)
WHERE window_days = 90
