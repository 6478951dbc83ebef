SELECT 'skill_trends' AS table_name, period, window_days, count(*) AS row_count,
    coalesce(sum(posting_count), 0)::BIGINT AS postings,
    count(mom_change) AS with_mom, count(yoy_change) AS with_yoy
FROM (SELECT * FROM skill_trends WHERE period <> DATE '2026-03-31'
    UNION ALL BY NAME SELECT * FROM {{refresh_skill_trends}})
GROUP BY period, window_days
UNION ALL
SELECT 'company_signals', period, window_days, count(*), coalesce(sum(total_postings), 0)::BIGINT,
    NULL, NULL
FROM (SELECT * FROM company_signals WHERE period <> DATE '2026-03-31'
    UNION ALL BY NAME SELECT * FROM {{refresh_company_signals}})
GROUP BY period, window_days
