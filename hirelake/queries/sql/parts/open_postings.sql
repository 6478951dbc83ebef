SELECT * FROM job_postings WHERE source_platform <> 'seed' AND is_active
