WITH found AS (
    SELECT list_rank, wanted.company_name AS search_text, c.company_id, c.company_name
    FROM curated_companies wanted
    LEFT JOIN companies c ON c.company_name ILIKE '%' || wanted.company_name || '%'
    QUALIFY row_number() OVER (PARTITION BY list_rank ORDER BY c.company_name, c.company_id) = 1
)
SELECT found.*,
    CASE WHEN period IS NOT NULL THEN total_postings WHEN found.company_id IS NOT NULL THEN (
        SELECT count(*) FROM job_postings p
        WHERE p.company_id = found.company_id AND posted_at >= TIMESTAMPTZ '2025-12-31 12:00:00+00'
    ) END AS total_postings,
    active_postings,
    CASE WHEN period IS NOT NULL
        THEN round_even(coalesce(hiring_velocity_score, 0)::DECIMAL(18, 10) * 10, 0)::DOUBLE / 10
    END AS hiring_velocity_score,
    CASE WHEN period IS NOT NULL THEN coalesce(top_skills, [])[:8] END AS top_skills,
    CASE WHEN period IS NOT NULL THEN coalesce(top_roles, [])[:5] END AS top_roles
FROM found LEFT JOIN (SELECT * FROM {{latest_signals}} WHERE window_days = 90) USING (company_id)
