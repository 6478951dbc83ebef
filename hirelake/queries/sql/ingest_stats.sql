SELECT grouping(source_platform) = 1 AS is_total, source_platform, count(*) AS processed,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'skipped_id') AS skipped_id,
    count(*) FILTER (outcome = 'skipped_content') AS skipped_content,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    coalesce(sum(len(skill_names)), 0)::BIGINT AS skills
FROM {{loaded: {{records}}}}
GROUP BY ROLLUP (source_platform)
