WITH hits AS (
    SELECT rule_rank, rule_rank = min(rule_rank) OVER (PARTITION BY job_id) AS is_first,
        p.title_family NOT IN (r.title_family, 'Other') AS differs
    FROM {{real_postings}} p JOIN title_rules r ON contains(lower({{best_title}}), keyword)
)
SELECT rule_rank, title_family, keyword, count(is_first) AS matches,
    count(*) FILTER (is_first) AS decides, count(*) FILTER (is_first AND differs) AS overruled
FROM title_rules LEFT JOIN hits USING (rule_rank)
GROUP BY ALL
