SELECT skill_name, title_family, location_country, count(*) AS posting_count,
    count(*) FILTER (is_required) AS required_count
FROM {{open_postings}} JOIN job_skills USING (job_id)
WHERE posted_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY ALL
