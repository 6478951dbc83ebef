SELECT response_id, item_no, item ->> 'id' AS source_id, item ->> 'redirect_url' AS source_url,
    {{trimmed: item ->> 'title'}} AS title_raw,
    {{trimmed: coalesce(nullif(item ->> '$.company.display_name', ''), 'Unknown')}} AS company_name,
    coalesce(nullif(item ->> '$.location.display_name', ''), nullif(city, ''), 'Unknown') AS location_raw,
    city AS location_city, upper(country) AS location_country,
    {{modality: title_raw || ' ' || description_raw}} AS work_modality, description_raw,
    {{whole_number: item ->> 'salary_min'}} AS salary_min,
    {{whole_number: item ->> 'salary_max'}} AS salary_max,
    CASE WHEN country IN ('fr', 'nl') THEN 'EUR' WHEN country = 'nz' THEN 'NZD'
        ELSE {{main_currency: location_country}} END AS salary_currency,
    coalesce({{iso_time: item ->> 'created'}}, fetched_at) AS posted_at
FROM (
    SELECT *, item ->> '$.location.area[#-1]' AS city,
        {{plain_text: item ->> 'description'}} AS description_raw
    FROM {{first_board_items: 'adzuna'}}
)
WHERE title_raw <> '' AND description_raw <> ''
