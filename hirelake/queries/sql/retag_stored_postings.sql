SELECT job_id, skill_name, if(stored.job_id IS NULL, 'added', 'removed') AS change,
    coalesce(found.skill_raw, stored.skill_raw) AS skill_raw
FROM (SELECT text_id AS job_id, *
    FROM {{mentions: SELECT job_id AS text_id, description_raw FROM job_postings}}) found
FULL JOIN job_skills AS stored USING (job_id, skill_name)
WHERE stored.job_id IS NULL OR (found.job_id IS NULL AND extraction_method = 'rule_based')
