SELECT source_platform, date_trunc('month', {{utc_day: ingested_at}})::DATE AS ingest_month,
    count(*) AS postings, median(lag_hours) AS median_lag_hours,
    quantile_cont(lag_hours, 0.95) AS p95_lag_hours,
    count(*) FILTER ({{utc_day: ingested_at}} > {{utc_day: posted_at}}) AS later_day,
    count(*) FILTER (lag_hours > 168) AS over_a_week
FROM (
    SELECT *, greatest(epoch_us(ingested_at) - epoch_us(posted_at), 0) / 3.6e9 AS lag_hours
    FROM {{real_postings}} WHERE posted_at IS NOT NULL AND ingested_at IS NOT NULL
)
GROUP BY ALL
