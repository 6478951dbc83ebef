SELECT source_platform, source_id, title_normalized, title_family, seniority_level, company_name,
    location_city, location_country, work_modality, {{collapsed: description_raw}} AS description_cleaned,
    salary_min, salary_max, posted_at, len(skill_names) AS skills, required_skills
FROM {{titled: {{loaded: {{records}}}}}}
WHERE outcome = 'inserted'
