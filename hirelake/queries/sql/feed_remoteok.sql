SELECT response_id, item_no, item ->> 'id' AS source_id,
    coalesce(nullif(item ->> 'url', ''), item ->> 'apply_url') AS source_url,
    item ->> 'position' AS title_raw,
    coalesce(nullif(item ->> 'company', ''), 'Unknown') AS company_name,
    place AS location_city, {{hint_inside: place}} AS location_country,
    {{collapsed: regexp_replace({{untagged: item ->> 'description'}}, '&#\d+;', ' ', 'g')}} AS description_raw,
    CASE WHEN low > high THEN high ELSE low END AS salary_min,
    CASE WHEN low > high THEN low ELSE high END AS salary_max,
    coalesce({{iso_time: item ->> 'date'}}, fetched_at) AS posted_at
FROM (
    SELECT *, coalesce(nullif(item ->> 'location', ''), 'Remote') AS place,
        nullif(greatest({{whole_number: item ->> 'salary_min'}}, 10000), 10000) AS low,
        nullif(greatest({{whole_number: item ->> 'salary_max'}}, 10000), 10000) AS high
    FROM {{board_items: 'remoteok'}}
) i
WHERE source_id <> '' AND title_raw <> '' AND description_raw <> ''
