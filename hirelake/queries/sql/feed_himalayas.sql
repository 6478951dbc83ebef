SELECT response_id, item_no, 'himalayas_' || own_id AS source_id,
    'https://board.example/jobs/' || coalesce(slug, own_id) AS source_url, title_raw,
    coalesce(nullif(item ->> '$.company.name', ''), 'Unknown') AS company_name,
    coalesce(nullif(seat, ''), 'Remote') AS location_city, {{hint_equal: seat}} AS location_country,
    {{collapsed: regexp_replace({{untagged: item ->> 'description'}}, '&#\d+;', '', 'g')}} AS description_raw,
    coalesce({{iso_time: stated_time}}, fetched_at) AS posted_at
FROM (
    SELECT *, coalesce(item ->> 'title', '') AS title_raw, nullif(item ->> 'slug', '') AS slug,
        coalesce(nullif(item ->> 'id', ''), slug, 'him_' || left(title_raw, 20)) AS own_id,
        item ->> '$.company.headquarters' AS seat,
        coalesce(nullif(item ->> 'createdAt', ''), item ->> 'publishedAt') AS stated_time
    FROM {{board_items: 'himalayas'}}
) i
WHERE description_raw <> ''
