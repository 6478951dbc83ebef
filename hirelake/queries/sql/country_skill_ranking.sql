WITH sums AS (
    SELECT location_country, period, skill_name, coalesce(sum(posting_count), 0)::BIGINT AS posting_count
    FROM skill_trends WHERE window_days = 30 AND location_country IS NOT NULL
    GROUP BY location_country, period, skill_name
    QUALIFY period = max(period) OVER (PARTITION BY location_country)
)
SELECT location_country,
    row_number() OVER (PARTITION BY location_country ORDER BY posting_count DESC, skill_name) AS rank,
    skill_name, coalesce({{category: sums.skill_name}}, 'other') AS skill_category, posting_count,
    coalesce(round_even(posting_count * 10000 / total, 0) / 100, 0) AS posting_share_pct, period
FROM sums
LEFT JOIN (SELECT location_country, count(*) AS total FROM {{open_postings}} GROUP BY ALL)
    USING (location_country)
QUALIFY rank <= 15
