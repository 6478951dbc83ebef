SELECT window_start, skill_name, count(DISTINCT (source_platform, source_id)) AS postings
FROM {{mentions: SELECT arrival AS text_id, description_raw FROM {{records}}}}
JOIN (SELECT *, {{utc_day: posted_at}} - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM raw_postings)
    ON arrival = text_id
WHERE source_id IS NOT NULL AND posted_at IS NOT NULL AND source_platform <> 'seed'
GROUP BY ALL
