SELECT place // 20 + 1 AS page, place % 20 + 1 AS rank, job_id, posted_at, rank = 20 AS is_cursor
FROM (
    SELECT *, row_number() OVER (ORDER BY posted_at DESC, job_id DESC) - 1 AS place
    FROM {{open_postings}}
    WHERE posted_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'
        OR posted_at = TIMESTAMPTZ '2026-03-15 00:00:00+00' AND job_id < '80000000-0000-4000-8000-000000000000'
)
WHERE page <= 3
