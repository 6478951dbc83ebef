WITH listing AS (SELECT *, {{skill_names: p.job_id}} AS skills FROM {{open_postings}} p),
matches AS (
    SELECT 1 AS request, * FROM listing
    WHERE (title_raw ILIKE '%engineer%' OR description_cleaned ILIKE '%engineer%')
        AND location_country = 'US' AND salary_min >= 60000 AND list_contains(skills, 'Quillon')
    UNION ALL
    SELECT 2, * FROM listing
    WHERE title_family = 'Software Engineering' AND work_modality = 'remote' AND seniority_level = 'mid'
    UNION ALL
    SELECT 3, * FROM listing
    WHERE (title_raw ILIKE '%route_planners%' OR description_cleaned ILIKE '%route_planners%')
        AND location_city ILIKE '%port%' AND posted_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT * FROM matches
