WITH register AS (
    SELECT [source_platform, source_id] FROM job_postings
    WHERE source_platform IS NOT NULL AND source_id IS NOT NULL
    UNION
    SELECT [content_hash] FROM job_postings WHERE content_hash IS NOT NULL
), counts AS (
    SELECT DISTINCT {{utc_day: posted_at}}, title_family, location_country,
        unnest(list_append({{skill_names: p.job_id}}, NULL))
    FROM {{open_postings}} p WHERE posted_at IS NOT NULL
), trends AS (
    SELECT * FROM skill_trends
    QUALIFY period = max(period) OVER (PARTITION BY title_family, location_country, window_days)
), sizes(table_name, row_count) AS (
    SELECT 'posting_register', count(*) FROM register
    UNION ALL SELECT 'daily_counts', count(*) FROM counts
    UNION ALL SELECT 'hiring_facts', count(*) FROM {{real_postings}}
        WHERE company_id IS NOT NULL AND posted_at IS NOT NULL
    UNION ALL SELECT 'latest_skill_trends', count(*) FROM trends
    UNION ALL SELECT 'latest_company_signals', count(*) FROM {{latest_signals}}
)
SELECT *, 0::BIGINT AS missing, 0::BIGINT AS unexpected FROM sizes
