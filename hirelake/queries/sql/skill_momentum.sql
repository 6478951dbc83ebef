WITH sums AS (
    SELECT scope, window_days, period, skill_name, coalesce(sum(posting_count), 0)::BIGINT AS n
    FROM {{scoped: skill_trends}} GROUP BY scope, window_days, period, skill_name
    QUALIFY period = max(period) OVER (PARTITION BY scope, window_days)
)
SELECT scope, skill_name, weekly.n AS cnt_7d, monthly.n AS cnt_30d,
    round(3000 * weekly.n / (7 * monthly.n)) / 100 AS momentum
FROM sums weekly JOIN sums monthly USING (scope, skill_name)
WHERE weekly.window_days = 7 AND monthly.window_days = 30 AND monthly.n >= 3
