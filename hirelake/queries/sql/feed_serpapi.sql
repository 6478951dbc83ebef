SELECT response_id, item_no,
    'serp_' || left(md5(concat(item ->> 'title', item ->> 'company_name', search_location)), 12) AS source_id,
    nullif(item ->> '$.apply_options[0].link', '') AS source_url,
    coalesce(nullif(item ->> 'title', ''), search_text) AS title_raw,
    coalesce(nullif(item ->> 'company_name', ''), 'Unknown') AS company_name,
    coalesce(nullif(item ->> 'location', ''), search_location) AS location_raw,
    {{trimmed: string_split(search_location, ',')[1]}} AS location_city, country AS location_country,
    {{modality: (item ->> 'location')}} AS work_modality,
    {{collapsed: regexp_replace(coalesce(nullif(item ->> 'description', ''), item ->> 'snippet'),
        '<[^>]+>', ' ', 'g')}} AS description_raw,
    if(country = 'IN', 'INR', 'USD') AS salary_currency,
    coalesce({{iso_time: item ->> '$.detected_extensions.posted_at'}}, fetched_at) AS posted_at
FROM {{board_items: 'serpapi'}}
WHERE description_raw <> ''
