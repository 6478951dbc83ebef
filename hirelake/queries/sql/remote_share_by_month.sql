SELECT DISTINCT title_family, location_country, month_start, count(*) OVER one_month AS postings,
    avg((work_modality = 'remote')::INTEGER) OVER one_month AS remote_share,
    avg((work_modality = 'hybrid')::INTEGER) OVER one_month AS hybrid_share,
    avg((work_modality = 'remote')::INTEGER) OVER three_months AS remote_share_3m
FROM (SELECT *, date_trunc('month', {{utc_day: posted_at}})::DATE AS month_start FROM {{real_postings}})
WHERE posted_at IS NOT NULL AND work_modality <> 'unspecified'
WINDOW one_month AS (PARTITION BY title_family, location_country, month_start),
    three_months AS (PARTITION BY title_family, location_country ORDER BY month_start
        RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)
