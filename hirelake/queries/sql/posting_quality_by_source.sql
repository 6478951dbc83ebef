SELECT source_platform, count(*) AS postings,
    count(*) FILTER (company_id IS NULL) AS no_company,
    count(*) FILTER (posted_at IS NULL) AS no_date,
    count(*) FILTER (posted_at > ingested_at) AS posted_after_ingest,
    count(*) FILTER (coalesce(title_family, 'Other') = 'Other') AS unclassified,
    count(*) FILTER (job_id NOT IN (SELECT job_id FROM job_skills)) AS no_skills,
    count(*) FILTER (salary_min IS NULL AND salary_max IS NULL) AS no_salary,
    count(*) FILTER (salary_min > salary_max) AS reversed_salary,
    count(*) FILTER (holders > 1) AS shared_hash
FROM (SELECT *, count(content_hash) OVER (PARTITION BY content_hash) AS holders FROM job_postings)
GROUP BY source_platform
