SELECT company_id, company_name, max(volume) AS peak_postings,
    first(posted_on ORDER BY volume DESC, posted_on) AS peak_day,
    min(posted_on) FILTER (volume >= 20) AS top_velocity_day
FROM (
    SELECT *, count(*) OVER (PARTITION BY company_id ORDER BY posted_on
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS volume
    FROM (SELECT company_id, {{utc_day: posted_at}} AS posted_on FROM {{real_postings}})
    WHERE posted_on IS NOT NULL
) JOIN companies USING (company_id)
GROUP BY company_id, company_name
