-- Each record with the outcome of loading it, its company's name and the skills it adds.
WITH known_companies AS (
    SELECT company_id, company_name, domain FROM companies
    UNION ALL
    SELECT 'curated ' || md5(domain), min_by(company_name, list_rank), domain
    FROM curated_companies ANTI JOIN companies USING (domain) GROUP BY domain
), hashed AS MATERIALIZED (
    SELECT *, to_json([source_platform, source_id])::VARCHAR AS id, {{content_hash}} AS content,
        EXISTS (SELECT 1 FROM job_postings p
            WHERE p.source_platform = m.source_platform AND p.source_id = m.source_id) AS id_stored
    FROM {{matched: {{validated: $x}}}} m
), claims AS MATERIALIZED (
    SELECT arrival, id, content FROM hashed ANTI JOIN job_postings ON content_hash = content
    WHERE accepted AND NOT id_stored
), decided AS MATERIALIZED (
    SELECT h.*, CASE WHEN NOT accepted THEN 'rejected'
        WHEN id_stored OR k.arrival < h.arrival THEN 'skipped_id'
        WHEN k.arrival = h.arrival THEN 'inserted' ELSE 'skipped_content' END AS outcome
    FROM hashed h LEFT JOIN {{kept_claims}} k USING (id)
), founded AS (
    SELECT company_id, min(arrival) AS founder, {{trimmed: min_by(company_name, arrival)}} AS new_name
    FROM decided WHERE matched_by = 'new' AND outcome IN ('inserted', 'skipped_content') GROUP BY ALL
), tags AS (
    SELECT text_id AS arrival, list(skill_name ORDER BY skill_name) AS found,
        count(*) FILTER (is_required) AS required
    FROM {{labelled_mentions:
        SELECT arrival AS text_id, description_raw FROM decided WHERE outcome = 'inserted'}}
    GROUP BY ALL
)
SELECT decided.* REPLACE (coalesce(stored_name, new_name) AS company_name),
    coalesce(founder = arrival, false) AS founds_company,
    coalesce(found, []) AS skill_names, coalesce(required, 0) AS required_skills
FROM decided LEFT JOIN founded USING (company_id) LEFT JOIN tags USING (arrival)
