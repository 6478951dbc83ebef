WITH listings AS (
    SELECT {{opening}} AS opening, source_platform, min(arrival) AS first_arrival,
        count(*) OVER (PARTITION BY source_platform) AS listed
    FROM raw_postings WHERE title_raw IS NOT NULL AND source_platform <> 'seed'
    GROUP BY opening, source_platform
)
SELECT a.source_platform AS platform_a, b.source_platform AS platform_b, count(*) AS shared,
    count(*) / (max(a.listed + b.listed) - count(*)) AS jaccard,
    count(*) FILTER (a.first_arrival < b.first_arrival) AS a_first
FROM listings a JOIN listings b ON a.opening = b.opening AND a.source_platform < b.source_platform
GROUP BY ALL
