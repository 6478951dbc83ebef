WITH claims AS MATERIALIZED (
    SELECT arrival, to_json([source_platform, source_id])::VARCHAR AS id,
        to_json({{opening}})::VARCHAR AS content
    FROM {{records}}
    WHERE source_platform IS NOT NULL AND source_id IS NOT NULL AND title_raw IS NOT NULL
), kept AS MATERIALIZED {{kept_claims}}
SELECT c.arrival,
    CASE WHEN by_id.id IS NOT NULL THEN 'same_id'
        WHEN by_content.id IS NOT NULL THEN 'same_content' ELSE 'kept' END AS outcome,
    coalesce(by_id.arrival, by_content.arrival, c.arrival) AS kept_arrival
FROM claims c
LEFT JOIN kept by_id ON by_id.id = c.id AND by_id.arrival < c.arrival
LEFT JOIN kept by_content ON by_content.content = c.content AND by_content.arrival < c.arrival
