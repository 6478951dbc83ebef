WITH tags AS (
    SELECT job_id, skill_name, count(*) OVER (PARTITION BY skill_name) AS postings
    FROM job_skills JOIN {{open_postings}} USING (job_id)
), pairs AS (
    SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS together,
        a.postings AS postings_a, b.postings AS postings_b
    FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
    GROUP BY ALL HAVING together >= 3
)
SELECT *, together * (SELECT count(DISTINCT job_id) FROM tags) / (postings_a * postings_b) AS lift,
    together / (postings_a + postings_b - together) AS jaccard
FROM pairs
