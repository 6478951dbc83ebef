SELECT job_id, was_active, seen >= TIMESTAMPTZ '2026-03-01 12:00:00+00' AS is_active, seen AS last_seen_at
FROM (
    SELECT job_id, is_active AS was_active, last_seen_at AS was_seen,
        greatest(last_seen_at, max(fetched_at)) AS seen
    FROM job_postings LEFT JOIN raw_postings USING (source_platform, source_id)
    GROUP BY job_id, is_active, last_seen_at
)
WHERE seen IS NOT NULL AND (seen IS DISTINCT FROM was_seen OR is_active IS DISTINCT FROM was_active)
