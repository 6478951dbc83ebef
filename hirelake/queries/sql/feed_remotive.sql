SELECT response_id, item_no, item ->> 'id' AS source_id, item ->> 'url' AS source_url,
    item ->> 'title' AS title_raw,
    {{trimmed: coalesce(nullif(item ->> 'company_name', ''), 'Unknown')}} AS company_name,
    place AS location_raw, {{hint_inside: place}} AS location_country,
    CASE WHEN job_type IN ('part_time', 'contract', 'internship') THEN job_type
        WHEN job_type = 'freelance' THEN 'contract' ELSE 'full_time' END AS employment_type,
    {{plain_text: item ->> 'description'}} AS description_raw,
    pay[1] AS salary_min, pay[2] AS salary_max,
    coalesce({{iso_time: item ->> 'publication_date'}}, fetched_at) AS posted_at
FROM (
    SELECT *, coalesce(nullif(item ->> 'candidate_required_location', ''), 'Remote') AS place,
        lower(item ->> 'job_type') AS job_type,
        regexp_extract_all(translate(lower(item ->> 'salary'), ', ', ''), '\d+(\.\d+)?k?') AS numbers,
        [trunc(rtrim(n, 'k')::DECIMAL(30, 8) * if(n LIKE '%k', 1000, 1))::BIGINT FOR n IN numbers] AS amounts,
        list_sort([amount FOR amount IN amounts IF amount >= 10000][:2]) AS pay
    FROM {{first_board_items: 'remotive'}}
) i
WHERE description_raw <> ''
