SELECT source_platform, source_id, min(arrival) AS first_arrival,
    first(title_raw ORDER BY arrival) AS title_raw, first(posted_at ORDER BY arrival) AS posted_at,
    count(DISTINCT arrival) AS sightings, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM raw_postings ANTI JOIN job_postings USING (source_platform, source_id)
WHERE source_platform IS NOT NULL AND source_id IS NOT NULL
GROUP BY source_platform, source_id
