SELECT title_family, skill_name, count(*) AS postings, count(*) FILTER (is_required) AS required,
    count(*) FILTER (NOT is_required) AS preferred, postings / max(total) AS family_share,
    avg(is_required::INTEGER) AS required_share, avg(confidence_score) AS mean_confidence
FROM (
    SELECT *, count(*) OVER (PARTITION BY title_family) AS total
    FROM {{open_postings}} WHERE posted_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00'
) JOIN job_skills USING (job_id)
GROUP BY title_family, skill_name
