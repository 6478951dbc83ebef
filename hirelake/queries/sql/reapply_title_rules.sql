SELECT job_id, p.title_family AS old_family, r.title_family, keyword
FROM job_postings p JOIN title_rules r ON contains(lower({{best_title}}), keyword)
QUALIFY rule_rank = min(rule_rank) OVER (PARTITION BY job_id)
    AND r.title_family IS DISTINCT FROM p.title_family
