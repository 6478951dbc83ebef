WITH aged AS (
    SELECT [title_family, location_country] AS market, is_active,
        (epoch_us(last_seen_at) - epoch_us(posted_at)) // 86400000000 AS age
    FROM {{real_postings}} WHERE is_active IS NOT NULL AND last_seen_at >= posted_at
), ages AS (
    SELECT market, age, count(*) AS n, count(*) FILTER (NOT is_active) AS closings,
        sum(count(*)) OVER (PARTITION BY market ORDER BY age DESC) AS as_old
    FROM aged GROUP BY market, age
)
SELECT market[1] AS title_family, market[2] AS location_country, age_days, sum(n)::BIGINT AS postings,
    sum(if(age >= age_days, n, 0))::BIGINT AS at_risk,
    sum(if(age <= age_days, closings, 0))::BIGINT AS closed,
    product(if(age <= age_days, 1 - closings / as_old, 1)) AS open_share
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS age_days FROM ages)
GROUP BY market, age_days
