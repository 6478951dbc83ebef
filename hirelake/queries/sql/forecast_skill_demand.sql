WITH series AS (
    SELECT skill_name, location_country,
        list(({{utc_day: posted_at}} - DATE '2026-01-05') // 7 + 1) AS posting_weeks
    FROM {{real_postings}} JOIN job_skills USING (job_id)
    WHERE {{utc_day: posted_at}} BETWEEN DATE '2026-01-05' AND DATE '2026-03-29'
    GROUP BY ALL HAVING count(*) >= 10
), weekly AS (
    SELECT *, len([w FOR w IN posting_weeks IF w = week_no]) AS postings
    FROM (SELECT *, unnest(range(1, 13)) AS week_no FROM series)
), lines AS (
    SELECT skill_name, location_country, sum(postings)::BIGINT AS history_postings,
        regr_slope(postings, week_no) AS slope, regr_intercept(postings, week_no) AS intercept
    FROM weekly GROUP BY ALL
)
SELECT skill_name, location_country, DATE '2026-01-05' + 7 * (week_no - 1) AS week_start,
    history_postings, round(slope, 4) AS weekly_slope,
    round(greatest(intercept + slope * week_no, 0), 4) AS forecast
FROM (SELECT *, unnest([13, 14, 15, 16]) AS week_no FROM lines)
