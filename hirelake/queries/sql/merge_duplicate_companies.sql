WITH members AS MATERIALIZED (
    SELECT company_id, list_append(company_aliases, company_name) AS names,
        first(company_id) OVER (PARTITION BY group_id ORDER BY domain NULLS LAST, company_id) AS survivor
    FROM companies JOIN {{company_duplicate_groups}} USING (company_id)
), folded AS (
    SELECT survivor, period, window_days,
        if(count(*) > 1, coalesce(sum(total_postings), 0), sum(total_postings))::BIGINT AS total,
        if(count(*) > 1, coalesce(sum(active_postings), 0), sum(active_postings))::BIGINT AS active,
        if(count(*) > 1, least(100, round(150 * total / window_days, 1)), max(hiring_velocity_score)) AS velocity
    FROM company_signals JOIN members USING (company_id)
    GROUP BY survivor, period, window_days
)
SELECT survivor AS company_id,
    coalesce(list(m.company_id ORDER BY m.company_id) FILTER (m.company_id <> survivor), []) AS merged_ids,
    list_sort(list_distinct(flatten(list(m.names)))) AS names,
    (SELECT count(*) FROM job_postings JOIN members o USING (company_id) WHERE o.survivor = m.survivor)
        AS postings,
    coalesce((SELECT list(struct_pack(period, window_days, total_postings := total,
            active_postings := active, hiring_velocity_score := velocity) ORDER BY period, window_days)
        FROM folded WHERE folded.survivor = m.survivor), []) AS signals
FROM members m
GROUP BY survivor
