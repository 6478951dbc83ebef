SELECT skill_name, count(*) AS sample_size, median(ratio) AS median_ratio, avg(ratio) AS mean_ratio
FROM (
    SELECT job_id, salary_min / median(salary_min) OVER alike AS ratio
    FROM {{real_postings}} WHERE salary_min > 0 AND posted_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    WINDOW alike AS (PARTITION BY title_family, seniority_level, location_country, salary_currency)
    QUALIFY count(*) OVER alike >= 3
) JOIN job_skills USING (job_id)
GROUP BY skill_name
HAVING sample_size >= 10
