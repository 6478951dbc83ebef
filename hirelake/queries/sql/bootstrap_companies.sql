SELECT company_id AS stored_id, company_name, domain, industry, company_stage, employee_count_range,
    hq_country, false AS is_new
FROM companies
UNION ALL
SELECT NULL, company_name, domain, industry, company_stage, employee_count_range, hq_country, true
FROM curated_companies ANTI JOIN companies USING (domain)
QUALIFY list_rank = min(list_rank) OVER (PARTITION BY domain)
