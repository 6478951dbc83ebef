WITH paid AS (
    SELECT location_country, [salary_currency, title_family, seniority_level] AS cell, salary_min,
        date_trunc('month', {{utc_day: posted_at}})::DATE AS month_start
    FROM {{real_postings}}
    WHERE salary_min > 0 AND posted_at IS NOT NULL AND location_country IS NOT NULL
        AND salary_currency IS NOT NULL
), medians AS (
    SELECT location_country, cell, month_start, median(salary_min::DOUBLE) AS pay FROM paid GROUP BY ALL
), months AS (
    SELECT p.location_country, p.month_start, count(*) AS postings,
        count(earlier.pay) AS matched_postings, geomean(own.pay / earlier.pay) AS pay_ratio
    FROM paid p
    JOIN medians own ON own.location_country = p.location_country
        AND own.cell IS NOT DISTINCT FROM p.cell AND own.month_start = p.month_start
    LEFT JOIN medians earlier ON earlier.location_country = p.location_country
        AND earlier.cell IS NOT DISTINCT FROM p.cell
        AND earlier.month_start + INTERVAL 1 MONTH = p.month_start
    GROUP BY ALL
)
SELECT *, 100 * coalesce(
    product(pay_ratio) OVER (PARTITION BY location_country ORDER BY month_start), 1) AS pay_index
FROM months
