SELECT response_id, item_no, 'jobicy_' || (item ->> 'id') AS source_id,
    coalesce(nullif(item ->> 'url', ''), item ->> 'jobUri') AS source_url,
    coalesce(item ->> 'jobTitle', '') AS title_raw,
    coalesce(nullif(item ->> 'companyName', ''), 'Unknown') AS company_name,
    item ->> 'companyUrl' AS company_domain,
    coalesce(nullif(item ->> 'jobGeo', ''), 'Remote') AS location_city,
    {{hint_equal: item ->> 'jobGeo'}} AS location_country,
    {{collapsed: {{untagged: coalesce(nullif(item ->> 'jobDescription', ''), item ->> 'description')}}}}
        AS description_raw,
    coalesce({{iso_time: item ->> 'pubDate'}}, fetched_at) AS posted_at
FROM {{first_board_items: 'jobicy'}} i
WHERE description_raw <> ''
