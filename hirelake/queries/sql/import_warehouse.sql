WITH keyed(table_name, day, key_text) AS (
    SELECT 'companies', NULL::DATE, company_id FROM companies
    UNION ALL SELECT 'job_postings', {{utc_day: posted_at}}, job_id FROM job_postings
    UNION ALL SELECT 'job_skills', {{utc_day: posted_at}}, job_id || '|' || skill_name
        FROM job_skills LEFT JOIN job_postings USING (job_id)
    UNION ALL SELECT 'skill_trends', period, trend_id FROM skill_trends
    UNION ALL SELECT 'company_signals', period, concat_ws('|', company_id, period, window_days)
        FROM company_signals
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
    sum(('0x' || sha256(key_text)[:8])::BIGINT)::BIGINT AS key_checksum
FROM keyed
GROUP BY ALL
