SELECT response_id, item_no, item ->> 'id' AS source_id, item ->> 'link' AS source_url,
    {{trimmed: item ->> 'title'}} AS title_raw,
    {{trimmed: coalesce(nullif(item ->> 'company', ''), 'Unknown')}} AS company_name, location_raw,
    CASE WHEN location_raw <> '' THEN {{trimmed: split_part(location_raw, ',', 1)}} END AS location_city,
    country AS location_country,
    {{modality: title_raw || ' ' || description_raw}} AS work_modality, description_raw,
    pay[1] AS salary_min, pay[2] AS salary_max,
    {{main_currency: country}} AS salary_currency, fetched_at AS posted_at
FROM (
    SELECT *, {{trimmed: coalesce(nullif(item ->> 'location', ''), search_location)}} AS location_raw,
        {{plain_text: coalesce(nullif(item ->> 'snippet', ''), item ->> 'description')}} AS description_raw,
        regexp_extract_all(replace(item ->> 'salary', ',', ''), '\d+')::BIGINT[] AS amounts,
        list_sort([amount FOR amount IN amounts IF amount > 1000][:2]) AS pay
    FROM {{first_board_items: 'jooble'}}
)
WHERE title_raw <> '' AND description_raw <> ''
