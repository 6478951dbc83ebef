WITH scoped AS {{scoped: {{real_postings}}}}
SELECT scope, 'source' AS dimension, source_platform AS value, count(*) AS postings
FROM scoped GROUP BY ALL
UNION ALL
SELECT scope, 'modality', work_modality, count(*)
FROM scoped WHERE is_active AND work_modality <> 'unspecified' GROUP BY ALL
UNION ALL
SELECT scope, 'top_family', title_family, count(*)
FROM scoped WHERE title_family <> 'Other' GROUP BY scope, title_family
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, title_family) = 1
