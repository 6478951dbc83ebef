SELECT sort_order, rank, job_id, posted_at, salary_min
FROM (
    SELECT job_id, posted_at, salary_min,
        row_number() OVER (ORDER BY posted_at DESC NULLS FIRST, job_id DESC) AS newest,
        row_number() OVER (ORDER BY posted_at NULLS LAST, job_id) AS oldest,
        row_number() OVER (ORDER BY salary_min DESC NULLS LAST, posted_at DESC NULLS FIRST, job_id DESC)
            AS salary_desc,
        row_number() OVER (ORDER BY salary_min NULLS LAST, posted_at DESC NULLS FIRST, job_id DESC)
            AS salary_asc
    FROM {{open_postings}} WHERE work_modality = 'remote'
) UNPIVOT (rank FOR sort_order IN (newest, oldest, salary_desc, salary_asc))
WHERE rank BETWEEN 21 AND 40
