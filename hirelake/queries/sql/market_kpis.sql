WITH postings AS {{scoped: {{real_postings}}}}
SELECT scope, count(job_id) AS total_postings, count(*) FILTER (is_active) AS active_postings,
    (SELECT count(DISTINCT skill_name) FROM postings p JOIN job_skills USING (job_id)
        WHERE p.scope = scopes.scope) AS unique_skills,
    count(DISTINCT company_id) FILTER (is_active) AS companies_hiring,
    count(DISTINCT nullif(title_family, 'Other')) AS role_families, max(posted_at) AS last_ingested,
    round_even(1000 * count(salary_min) / greatest(total_postings, 1), 0) / 10 AS salary_coverage_pct
FROM (SELECT 'GLOBAL' AS scope UNION SELECT scope FROM postings) scopes
LEFT JOIN postings USING (scope)
GROUP BY scope
