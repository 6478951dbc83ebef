WITH tagged AS (SELECT *, {{skill_names: p.job_id}} AS skill_names FROM job_postings p)
SELECT * FROM {{signals_of: tagged}} SEMI JOIN companies USING (company_id)
