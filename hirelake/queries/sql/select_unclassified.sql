SELECT job_id, {{best_title}} AS title,
    row_number() OVER (ORDER BY ingested_at DESC NULLS FIRST, job_id) AS "position",
    ("position" + 24) // 25 AS batch_no
FROM {{real_postings}}
WHERE coalesce(title_family, 'Other') = 'Other'
