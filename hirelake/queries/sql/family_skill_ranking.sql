WITH latest AS (
    SELECT * FROM skill_trends WHERE window_days = 30 AND title_family IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY title_family)
)
SELECT title_family, order_by,
    row_number() OVER (PARTITION BY title_family, order_by
        ORDER BY measure DESC NULLS LAST, skill_name, location_country NULLS LAST, trend_id) AS rank,
    skill_name, location_country, {{category: t.skill_name}} AS skill_category, posting_count,
    round_even(posting_share::VARCHAR::DECIMAL(30, 22) * 10000, 0)::DOUBLE / 10000 AS posting_share,
    round_even(mom_change::VARCHAR::DECIMAL(30, 22) * 10000, 0)::DOUBLE / 10000 AS mom_change,
    round_even(yoy_change::VARCHAR::DECIMAL(30, 22) * 10000, 0)::DOUBLE / 10000 AS yoy_change,
    period - 30 AS period_start, period AS period_end
FROM (SELECT *, unnest(['posting_count', 'posting_share', 'mom_change']) AS order_by,
    unnest([posting_count, posting_share, mom_change]) AS measure FROM latest) t
QUALIFY rank <= 25
