SELECT response_id, item_no, item ->> 'slug' AS source_id, item ->> 'url' AS source_url,
    item ->> 'title' AS title_raw,
    {{trimmed: coalesce(nullif(item ->> 'company_name', ''), 'Unknown')}} AS company_name,
    coalesce(nullif(place, ''), if(is_remote, 'Remote', 'Unknown')) AS location_raw,
    if(is_remote, 'Remote', coalesce(nullif({{trimmed: split_part(place, ',', 1)}}, ''), 'Unknown'))
        AS location_city,
    {{hint_inside: place}} AS location_country, if(is_remote, 'remote', 'onsite') AS work_modality,
    CASE WHEN job_type LIKE '%part%' THEN 'part_time'
        WHEN regexp_matches(job_type, 'contract|freelance') THEN 'contract'
        WHEN job_type LIKE '%intern%' THEN 'internship' ELSE 'full_time' END AS employment_type,
    {{plain_text: item ->> 'description'}} AS description_raw,
    coalesce(CASE WHEN json_type(item, '$.created_at') = 'VARCHAR' THEN {{iso_time: item ->> 'created_at'}}
        ELSE to_timestamp(try_cast(item ->> 'created_at' AS DOUBLE)) END, fetched_at) AS posted_at
FROM (
    SELECT *, item ->> 'location' AS place, (item -> 'remote')::VARCHAR = 'true' AS is_remote,
        [lower(t) FOR t IN json_extract_string(item, '$.job_types[*]')
            IF regexp_matches(lower(t), 'part|contract|freelance|intern')][-1] AS job_type
    FROM {{board_items: 'arbeitnow'}}
) i
WHERE description_raw <> ''
