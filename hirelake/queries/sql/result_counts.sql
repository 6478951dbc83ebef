WITH matches AS (
    SELECT request, job_id, posted_at FROM {{search_matches}}
    UNION ALL
    SELECT 4, job_id, posted_at FROM {{open_postings}} p
    WHERE list_has_all({{skill_names: p.job_id}}, ['Quillon', 'tql'])
)
SELECT request,
    least(20, count(*) FILTER (posted_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'
        OR posted_at = TIMESTAMPTZ '2026-03-15 00:00:00+00'
        AND job_id < '80000000-0000-4000-8000-000000000000')) AS shown,
    count(job_id) AS total_count
FROM (VALUES (1), (2), (3), (4)) requests(request) LEFT JOIN matches USING (request)
GROUP BY request
