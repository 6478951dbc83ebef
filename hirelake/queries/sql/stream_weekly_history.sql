SELECT location_country, date_trunc('week', {{utc_day: posted_at}})::DATE AS week_start,
    count(*) AS postings, count(salary_min) AS with_salary, max(posted_at) AS latest_posted_at
FROM {{real_postings}}
WHERE posted_at IS NOT NULL
GROUP BY ALL
