WITH staged AS (
    SELECT * EXCLUDE (company_stage), unnest(['ALL', company_stage]) AS company_stage
    FROM (SELECT *, unnest([30, 90, 365]) AS window_days FROM job_postings)
    LEFT JOIN companies USING (company_id)
    WHERE {{in_window}} AND salary_min IS NOT NULL AND seniority_level IS NOT NULL
        AND title_family IN ('Data Engineering', 'Data Science', 'ML Engineering',
            'Software Engineering', 'Product Management')
)
SELECT window_days, title_family, seniority_level, scope AS country, company_stage,
    count(*) AS sample_size,
    round_even(round(quantile_cont(salary_min, 0.10), 3), 0) AS p10,
    round_even(round(quantile_cont(salary_min, 0.25), 3), 0) AS p25,
    round_even(round(quantile_cont(salary_min, 0.50), 3), 0) AS p50,
    round_even(round(quantile_cont(salary_max, 0.75), 3), 0) AS p75,
    round_even(round(quantile_cont(salary_max, 0.90), 3), 0) AS p90, 'USD' AS currency
FROM {{scoped: staged}}
WHERE company_stage IS NOT NULL
GROUP BY ALL
HAVING sample_size >= 10
