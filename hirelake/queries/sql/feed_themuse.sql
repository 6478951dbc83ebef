WITH items AS (
    SELECT *, [coalesce(l ->> 'name', '') FOR l IN json_extract(item, '$.locations[*]')] AS places
    FROM {{first_board_items: 'themuse'}}
), hinted AS (
    SELECT response_id, item_no, first(h.country ORDER BY place_no, hint_rank) AS hinted_country
    FROM (SELECT *, unnest(places) AS place, unnest(range(len(places))) AS place_no FROM items) i
    JOIN country_hints h ON h.board = i.board AND contains(lower(place), hint)
    GROUP BY ALL
)
SELECT response_id, item_no, 'muse_' || (item ->> 'id') AS source_id,
    item ->> '$.refs.landing_page' AS source_url, coalesce(item ->> 'name', '') AS title_raw,
    coalesce(nullif(item ->> '$.company.name', ''), 'Unknown') AS company_name,
    if(len(places) > 0, array_to_string(places, ', '), 'Remote') AS location_raw,
    coalesce(places[1], 'Remote') AS location_city, coalesce(hinted_country, 'US') AS location_country,
    if(location_raw ILIKE '%remote%', 'remote', 'onsite') AS work_modality,
    {{collapsed: {{untagged: item ->> 'contents'}}}} AS description_raw,
    coalesce({{iso_time: item ->> 'publication_date'}}, fetched_at) AS posted_at
FROM items LEFT JOIN hinted USING (response_id, item_no)
WHERE description_raw <> ''
