SELECT job_id,
    if(NOT is_active AND posted_at < TIMESTAMPTZ '2025-03-31 00:00:00+00', 'archive', 'current') AS place,
    source_platform, source_id, content_hash,
    coalesce(skills, 0) AS skills, coalesce(blocked_records, 0) AS blocked_records
FROM job_postings
LEFT JOIN (SELECT job_id, count(*) AS skills FROM job_skills GROUP BY ALL) USING (job_id)
LEFT JOIN (SELECT job_id, count(*) AS blocked_records FROM {{flag_known_postings}} GROUP BY ALL)
    USING (job_id)
