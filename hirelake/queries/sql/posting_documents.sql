SELECT job_id, source_platform, source_url, title_raw, title_normalized, title_family, seniority_level,
    CASE WHEN company_id IS NOT NULL THEN struct_pack(company_id,
        company_name := coalesce(company_name, ''), domain, industry, company_stage,
        employee_count_range, hq_country) END AS company,
    struct_pack(raw := location_raw, city := location_city, country := location_country,
        modality := coalesce(nullif(work_modality, ''), 'unspecified')) AS location,
    coalesce(nullif(employment_type, ''), 'full_time') AS employment_type,
    CASE WHEN salary_min <> 0 OR salary_max <> 0 THEN struct_pack(min := salary_min, max := salary_max,
        currency := coalesce(nullif(salary_currency, ''), 'USD'), source := salary_source) END AS salary,
    {{skill_names: p.job_id}} AS skills, posted_at, is_active
FROM job_postings p LEFT JOIN companies USING (company_id)
