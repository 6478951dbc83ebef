WITH missing AS (
    SELECT period, unnest([7, 30, 90, 365]) AS window_days
    FROM (SELECT DATE '2026-03-01' + range::INTEGER AS period FROM range(30))
    ANTI JOIN skill_trends USING (period)
), windowed AS (
    SELECT period, window_days, job_id, title_family, location_country,
        count(*) OVER (PARTITION BY period, window_days) AS total
    FROM missing JOIN {{open_postings}} ON {{utc_day: posted_at}} BETWEEN period - window_days AND period
)
SELECT period, window_days, skill_name, title_family, location_country, count(*) AS posting_count,
    round_even(count(*) * 1000000 / max(total), 0) / 1000000 AS posting_share
FROM windowed JOIN job_skills USING (job_id)
GROUP BY ALL
