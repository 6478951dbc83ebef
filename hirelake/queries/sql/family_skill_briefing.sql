SELECT title_family,
    row_number() OVER (PARTITION BY title_family
        ORDER BY posting_share DESC NULLS LAST, skill_name, location_country NULLS LAST, trend_id) AS rank,
    skill_name, location_country, coalesce({{category: t.skill_name}}, 'other') AS skill_category,
    posting_count,
    round_even(coalesce(posting_share, 0)::VARCHAR::DECIMAL(30, 22) * 10000, 0)::DOUBLE / 100
        AS posting_share_pct,
    round_even(mom_change::VARCHAR::DECIMAL(30, 22) * 1000, 0)::DOUBLE / 10 AS mom_change_pct, period
FROM (
    SELECT * FROM skill_trends WHERE window_days = 30 AND title_family IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY title_family)
) t
QUALIFY rank <= 15
