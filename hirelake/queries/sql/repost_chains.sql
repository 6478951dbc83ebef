WITH roles AS (
    SELECT *, lower({{best_title}}) AS title, coalesce(lower(location_city), '') AS city
    FROM {{real_postings}} WHERE company_id IS NOT NULL AND posted_at IS NOT NULL
), gaps AS (
    SELECT *, epoch(posted_at) - lag(epoch(posted_at)) OVER in_time > 720 * 3600 AS starts_anew
    FROM roles WINDOW in_time AS (PARTITION BY company_id, title, city ORDER BY posted_at, job_id)
), chained AS (
    SELECT *, count(*) FILTER (starts_anew) OVER in_time AS chain
    FROM gaps WINDOW in_time AS (PARTITION BY company_id, title, city ORDER BY posted_at, job_id)
)
SELECT first(job_id ORDER BY posted_at, job_id) AS first_job_id, company_id, title, city,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at, count(*) AS postings,
    count(DISTINCT source_platform) AS platforms
FROM chained
GROUP BY company_id, title, city, chain
HAVING postings >= 2
