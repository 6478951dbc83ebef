WITH added AS MATERIALIZED (
    SELECT source_platform, company_id, company_name, posted_at, true AS is_active, title_family,
        salary_min, salary_max, skill_names
    FROM {{titled: {{loaded: {{records}}}}}}
    WHERE outcome = 'inserted'
), tagged AS (
    SELECT *, {{skill_names: p.job_id}} AS skill_names FROM job_postings p
    UNION ALL BY NAME
    SELECT * FROM added
), named AS (
    SELECT company_id, company_id AS stored_id, company_name FROM companies
    UNION ALL
    SELECT DISTINCT company_id, NULL, company_name FROM added ANTI JOIN companies USING (company_id)
)
SELECT * EXCLUDE (company_id) FROM named JOIN {{signals_of: tagged}} USING (company_id)
