SELECT arrival,
    CASE WHEN count(same_id.job_id) > 0 THEN 'known_id'
        WHEN count(same_content.job_id) > 0 THEN 'known_content' ELSE 'new' END AS status,
    coalesce(min(same_id.job_id), min(same_content.job_id)) AS job_id
FROM {{records}} r
LEFT JOIN {{fingerprint_postings}} f USING (arrival)
LEFT JOIN job_postings same_id USING (source_platform, source_id)
LEFT JOIN job_postings same_content ON same_content.content_hash = f.content_hash
GROUP BY arrival
