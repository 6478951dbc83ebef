SELECT scope, dimension,
    row_number() OVER (PARTITION BY scope, dimension ORDER BY count(*) DESC, value) AS rank,
    value, count(*) AS postings
FROM (
    SELECT scope, 'all' AS total, work_modality AS modality,
        coalesce(seniority_level, 'unspecified') AS seniority,
        nullif(title_family, 'Other') AS family, company_name AS company
    FROM {{scoped: {{open_postings}}}} LEFT JOIN companies USING (company_id)
    WHERE posted_at >= TIMESTAMPTZ '2026-03-01 12:00:00+00'
) UNPIVOT (value FOR dimension IN (total, modality, seniority, family, company))
GROUP BY scope, dimension, value
QUALIFY rank <= CASE dimension WHEN 'seniority' THEN 6 WHEN 'family' THEN 8 WHEN 'company' THEN 10
    ELSE rank END
