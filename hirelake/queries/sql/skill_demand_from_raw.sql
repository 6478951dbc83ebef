WITH kept AS MATERIALIZED (
    SELECT * FROM {{titled: {{records}}}}
    WHERE source_id IS NOT NULL AND title_raw IS NOT NULL AND source_platform <> 'seed'
    QUALIFY arrival = min(arrival) OVER (PARTITION BY source_platform, source_id)
        AND posted_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
)
SELECT title_family,
    row_number() OVER (PARTITION BY title_family ORDER BY count(*) DESC, skill_name) AS rank,
    skill_name, count(*) AS posting_count,
    round_even(count(*) * 10000 / (SELECT count(*) FROM kept), 0) / 10000 AS posting_share
FROM {{mentions: SELECT arrival AS text_id, description_raw FROM kept}} JOIN kept ON arrival = text_id
GROUP BY title_family, skill_name
QUALIFY rank <= 10
