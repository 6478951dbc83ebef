WITH verdicts (rule, table_name, is_wrong) AS (
    SELECT 'repeated_key', 'companies', count(domain) OVER (PARTITION BY domain) > 1 FROM companies
    UNION ALL
    SELECT 'repeated_key', 'job_postings', count(*) OVER (PARTITION BY source_platform, source_id) > 1
    FROM job_postings
    UNION ALL
    SELECT 'repeated_key', 'job_skills', count(*) OVER (PARTITION BY job_id, skill_name) > 1 FROM job_skills
    UNION ALL
    SELECT 'repeated_key', 'company_signals', count(*) OVER (PARTITION BY company_id, period, window_days) > 1
    FROM company_signals
    UNION ALL
    SELECT 'repeated_key', 'skill_trends',
        count(*) OVER (PARTITION BY skill_name, title_family, location_country, period, window_days) > 1
    FROM skill_trends
    UNION ALL
    SELECT 'orphan', 'job_postings', company_id NOT IN (SELECT company_id FROM companies) FROM job_postings
    UNION ALL
    SELECT 'orphan', 'company_signals', company_id NOT IN (SELECT company_id FROM companies)
    FROM company_signals
    UNION ALL
    SELECT 'orphan', 'job_skills', job_id NOT IN (SELECT job_id FROM job_postings) FROM job_skills
    UNION ALL
    SELECT 'unknown_skill', 'job_skills', skill_name NOT IN (SELECT skill_name FROM skill_aliases)
    FROM job_skills
    UNION ALL
    SELECT 'unknown_skill', 'skill_trends', skill_name NOT IN (SELECT skill_name FROM skill_aliases)
    FROM skill_trends
    UNION ALL
    SELECT 'stale_hash', 'job_postings', content_hash IS DISTINCT FROM sha256(concat(
        coalesce(company_id, 'unknown'), '|', lower(title_normalized), '|', lower(location_city), '|',
        coalesce({{utc_day: posted_at}}, DATE '2026-01-01')))
    FROM job_postings
)
SELECT rule, table_name, count(*) AS row_count, count(*) FILTER (is_wrong) AS violations
FROM verdicts GROUP BY ALL
UNION ALL SELECT 'empty', 'title_rules', count(*), (count(*) = 0)::BIGINT FROM title_rules
UNION ALL SELECT 'empty', 'skill_aliases', count(*), (count(*) = 0)::BIGINT FROM skill_aliases
UNION ALL SELECT 'empty', 'country_hints', count(*), (count(*) = 0)::BIGINT FROM country_hints
