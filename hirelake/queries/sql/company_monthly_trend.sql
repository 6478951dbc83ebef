SELECT company_id, date_trunc('month', {{utc_day: posted_at}})::DATE AS month_start, count(*) AS postings
FROM job_postings
WHERE company_id IS NOT NULL AND posted_at >= TIMESTAMPTZ '2025-09-30 12:00:00+00'
GROUP BY ALL
