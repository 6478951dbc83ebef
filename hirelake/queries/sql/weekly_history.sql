SELECT scope, date_trunc('week', {{utc_day: posted_at}})::DATE AS week_start, count(*) AS postings
FROM {{scoped: {{real_postings}}}}
WHERE posted_at >= TIMESTAMPTZ '2025-12-31 12:00:00+00'
GROUP BY ALL
