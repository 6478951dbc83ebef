SELECT request,
    row_number() OVER (PARTITION BY request ORDER BY posted_at DESC NULLS FIRST, job_id DESC) AS rank,
    job_id, title_raw, company_name, skills, posted_at,
    count(*) OVER (PARTITION BY request) AS total_count
FROM {{search_matches}} LEFT JOIN companies USING (company_id)
QUALIFY rank <= 20
