-- The day's signals of the companies behind some postings, each with its skill_names.
WITH windowed AS (
    SELECT * FROM (SELECT *, unnest([30, 90, 365]) AS window_days FROM $x)
    WHERE source_platform <> 'seed' AND {{in_window}}
), skills AS (
    SELECT company_id, window_days, list(skill_name ORDER BY n DESC, skill_name)[:10] AS commonest
    FROM (SELECT company_id, window_days, skill_name, count(*) AS n
        FROM windowed, unnest(skill_names) listed(skill_name) GROUP BY ALL)
    GROUP BY company_id, window_days
), roles AS (
    SELECT company_id, window_days, list(title_family ORDER BY n DESC, title_family)[:5] AS commonest
    FROM (SELECT company_id, window_days, title_family, count(*) AS n
        FROM windowed WHERE title_family IS NOT NULL GROUP BY ALL)
    GROUP BY company_id, window_days
)
SELECT company_id, DATE '2026-03-31' AS period, window_days, count(*) AS total_postings,
    count(*) FILTER (is_active) AS active_postings,
    least(100, round(150 * count(*) / window_days, 1)) AS hiring_velocity_score,
    coalesce(any_value(skills.commonest), []) AS top_skills,
    coalesce(any_value(roles.commonest), []) AS top_roles,
    nullif(trunc(median(salary_min)), 0)::INTEGER AS median_salary_min,
    nullif(trunc(median(salary_max)), 0)::INTEGER AS median_salary_max
FROM windowed
LEFT JOIN skills USING (company_id, window_days)
LEFT JOIN roles USING (company_id, window_days)
GROUP BY company_id, window_days
