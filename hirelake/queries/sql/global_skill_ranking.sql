WITH sums AS (
    SELECT window_days, period, skill_name, coalesce(sum(posting_count), 0)::BIGINT AS posting_count
    FROM skill_trends GROUP BY window_days, period, skill_name
    QUALIFY period = max(period) OVER (PARTITION BY window_days)
)
SELECT window_days,
    row_number() OVER (PARTITION BY window_days ORDER BY posting_count DESC, skill_name) AS rank,
    skill_name, {{category: sums.skill_name}} AS skill_category, posting_count,
    round_even(posting_count * 10000 / (SELECT nullif(count(*), 0) FROM job_postings WHERE is_active), 0)
        / 10000 AS posting_share,
    period - window_days AS period_start, period AS period_end
FROM sums
QUALIFY rank <= 25
