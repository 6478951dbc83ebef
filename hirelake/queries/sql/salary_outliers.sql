SELECT *, if(salary_min < q1, 'low', 'high') AS direction
FROM (
    SELECT job_id, salary_min, count(*) OVER alike AS peers,
        quantile_cont(salary_min, 0.25) OVER alike AS q1, quantile_cont(salary_min, 0.75) OVER alike AS q3
    FROM {{real_postings}} WHERE salary_min IS NOT NULL
    WINDOW alike AS (PARTITION BY title_family, seniority_level, location_country, salary_currency)
)
WHERE peers >= 5 AND salary_min NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
