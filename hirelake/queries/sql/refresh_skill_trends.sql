WITH windowed AS (
    SELECT *, count(*) OVER (PARTITION BY window_days) AS total
    FROM (SELECT *, unnest([7, 30, 90, 365]) AS window_days FROM {{open_postings}})
    WHERE {{in_window}}
), today AS (
    SELECT skill_name, title_family, location_country, DATE '2026-03-31' AS period, window_days,
        count(DISTINCT job_id) AS posting_count,
        round_even(posting_count * 1000000 / max(total), 0) / 1000000 AS posting_share
    FROM windowed JOIN job_skills USING (job_id)
    GROUP BY skill_name, title_family, location_country, window_days
)
SELECT t.*,
    first(t.posting_share - h.posting_share ORDER BY abs(t.period - h.period - 30), h.period DESC, trend_id)
        FILTER (t.period - h.period BETWEEN 20 AND 40) AS mom_change,
    first(t.posting_share - h.posting_share ORDER BY abs(t.period - h.period - 365), h.period DESC, trend_id)
        FILTER (t.period - h.period BETWEEN 335 AND 395) AS yoy_change
FROM today t LEFT JOIN skill_trends h
    ON h.skill_name = t.skill_name AND h.window_days = t.window_days
    AND h.title_family IS NOT DISTINCT FROM t.title_family
    AND h.location_country IS NOT DISTINCT FROM t.location_country
GROUP BY ALL
