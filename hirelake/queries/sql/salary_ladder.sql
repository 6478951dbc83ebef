SELECT title_family, location_country, coalesce(seniority_level, 'unspecified') AS seniority,
    row_number() OVER (PARTITION BY title_family, location_country ORDER BY min(salary_min), seniority)
        AS rank,
    count(*) AS sample_size,
    round_even(quantile_cont(salary_min, 0.25), 0)::INTEGER AS p25,
    round_even(quantile_cont(salary_min, 0.50), 0)::INTEGER AS p50,
    round_even(quantile_cont(salary_max, 0.75), 0)::INTEGER AS p75,
    {{main_currency: location_country}} AS currency
FROM job_postings
WHERE title_family IS NOT NULL AND location_country IS NOT NULL AND salary_min IS NOT NULL
    AND posted_at >= TIMESTAMPTZ '2025-12-31 12:00:00+00'
GROUP BY title_family, location_country, seniority
HAVING sample_size >= 3
