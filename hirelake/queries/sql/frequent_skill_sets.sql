WITH RECURSIVE tags AS MATERIALIZED (
    SELECT job_id, skill_name, count(DISTINCT job_id) OVER () AS total
    FROM job_skills JOIN {{open_postings}} USING (job_id)
), holders (job_id, skills, total) AS (
    SELECT job_id, [skill_name], total FROM tags
    UNION ALL
    SELECT job_id, list_append(skills, skill_name), tags.total
    FROM holders JOIN tags USING (job_id) WHERE skill_name > skills[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY skills, skill_name) >= greatest(1000, tags.total)
)
SELECT skills, len(skills) AS size, count(*) AS postings, count(*) / max(total) AS support
FROM holders WHERE len(skills) >= 2
GROUP BY skills
