SELECT * REPLACE (
        coalesce(location_country, 'US') AS location_country,
        coalesce(work_modality, 'unspecified') AS work_modality,
        coalesce(employment_type, 'full_time') AS employment_type,
        coalesce(salary_currency, 'USD') AS salary_currency,
        CASE WHEN salary_min BETWEEN 10000 AND 2000000 THEN salary_min END AS salary_min,
        CASE WHEN salary_max BETWEEN 10000 AND 2000000 THEN salary_max END AS salary_max),
    list_sort(list_distinct([
        CASE WHEN source_id IS NULL OR length(source_id) > 255 THEN 'source_id' END,
        CASE WHEN title_raw IS NULL OR length(title_raw) > 500 THEN 'title_raw' END,
        CASE WHEN company_name IS NULL OR length(company_name) > 255 THEN 'company_name' END,
        CASE WHEN description_raw IS NULL THEN 'description_raw' END,
        CASE WHEN length(location_raw) > 255 THEN 'location_raw' END,
        CASE WHEN length(location_city) > 100 THEN 'location_city' END,
        CASE WHEN length(location_country) > 2 THEN 'location_country' END,
        CASE WHEN length(salary_currency) > 3 THEN 'salary_currency' END,
        CASE WHEN source_platform IS NULL OR source_platform NOT IN ('linkedin', 'indeed', 'remoteok',
            'remotive', 'arbeitnow', 'adzuna', 'jooble', 'yc_jobs', 'career_page', 'seed', 'other')
            THEN 'source_platform' END,
        CASE WHEN work_modality NOT IN ('remote', 'hybrid', 'onsite', 'unspecified')
            THEN 'work_modality' END,
        CASE WHEN employment_type NOT IN ('full_time', 'part_time', 'contract', 'internship')
            THEN 'employment_type' END,
        CASE WHEN seniority_level NOT IN ('intern', 'junior', 'mid', 'senior', 'staff', 'principal',
            'executive') THEN 'seniority_level' END,
        CASE WHEN salary_source NOT IN ('posted', 'inferred', 'glassdoor_enrichment')
            THEN 'salary_source' END
    ])) AS errors,
    len(errors) = 0 AS accepted
FROM $x
