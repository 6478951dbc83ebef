SELECT scope, total_postings, active_postings, unique_skills, companies_hiring,
    max(value) FILTER (dimension = 'top_family') AS top_family, salary_coverage_pct,
    coalesce(list(struct_pack(source_platform := value, postings) ORDER BY postings DESC, value)
        FILTER (dimension = 'source'), []) AS data_sources
FROM {{market_kpis}} LEFT JOIN {{market_breakdowns}} USING (scope)
GROUP BY ALL
