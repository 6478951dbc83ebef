WITH answers (request, rank, item, value, shown) AS (
    SELECT 1, row_number() OVER (ORDER BY posting_count DESC NULLS LAST, skill_name, trend_id),
        skill_name, posting_count, 10
    FROM (SELECT * FROM skill_trends
        WHERE title_family = 'Data Engineering' AND location_country = 'US' AND window_days = 90
        QUALIFY period = max(period) OVER ())
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY coalesce(sum(posting_count), 0) DESC, skill_name),
        skill_name, coalesce(sum(posting_count), 0), 12
    FROM (SELECT * FROM skill_trends WHERE location_country = 'AU' AND window_days = 7
        QUALIFY period = max(period) OVER ())
    GROUP BY skill_name
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY count(*) DESC, company_name), company_name, count(*), 10
    FROM {{open_postings}} JOIN companies USING (company_id)
    WHERE title_family = 'Software Engineering' AND location_country = 'DE'
        AND posted_at >= TIMESTAMPTZ '2025-12-31 12:00:00+00'
    GROUP BY company_name
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY min(salary_min), seniority), seniority,
        round_even(median(salary_min), 0), 100
    FROM (SELECT *, coalesce(seniority_level, 'unspecified') AS seniority FROM job_postings)
    WHERE title_family = 'Software Engineering' AND location_country = 'US'
        AND posted_at >= TIMESTAMPTZ '2025-03-31 12:00:00+00'
    GROUP BY seniority HAVING count(salary_min) >= 3
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY count(*) DESC, company_name, company_id), company_id, count(*), 20
    FROM {{open_postings}} JOIN companies USING (company_id)
    WHERE company_stage = 'enterprise'
    GROUP BY company_id, company_name
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY posted_at DESC NULLS FIRST, job_id DESC), job_id,
        count(*) OVER (), 5
    FROM {{open_postings}}
    WHERE work_modality = 'hybrid' AND (title_raw ILIKE '%analyst%' OR description_cleaned ILIKE '%analyst%')
)
SELECT request, rank, 'ok' AS status, item, value::BIGINT AS value FROM answers WHERE rank <= shown
UNION ALL
SELECT 7, NULL, 'refused', NULL, NULL
