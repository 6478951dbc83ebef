WITH baselines AS (
    SELECT company_id, period AS prior_period, total_postings AS prior_postings
    FROM company_signals
    WHERE window_days = 30 AND total_postings IS NOT NULL AND DATE '2026-03-31' - period BETWEEN 20 AND 40
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY abs(DATE '2026-03-01' - period), period DESC) = 1
), compared AS (
    SELECT company_id, industry, prior_period, prior_postings,
        count(*) FILTER (posted_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS current_postings
    FROM companies JOIN baselines USING (company_id) LEFT JOIN {{real_postings}} USING (company_id)
    GROUP BY ALL
)
SELECT *, current_postings - prior_postings AS change,
    rank() OVER (PARTITION BY industry ORDER BY current_postings - prior_postings DESC) AS industry_rank
FROM compared
