-- Matches records against the relation known_companies.
SELECT r.*,
    CASE WHEN d.company_id IS NOT NULL THEN 'domain'
        WHEN coalesce(lower(r.company_name), '') IN ('', 'unknown') THEN 'none'
        WHEN n.company_id IS NOT NULL THEN 'name' ELSE 'new' END AS matched_by,
    CASE matched_by WHEN 'domain' THEN d.company_id WHEN 'name' THEN n.company_id
        WHEN 'new' THEN 'new ' || md5(name_key) END AS company_id,
    CASE matched_by WHEN 'domain' THEN d.company_name WHEN 'name' THEN n.company_name END AS stored_name
FROM (SELECT *, {{trimmed: lower(company_name)}} AS name_key FROM $x) r
LEFT JOIN known_companies d ON d.domain = nullif(r.company_domain, '')
LEFT JOIN known_companies n ON lower(n.company_name) = name_key
QUALIFY row_number() OVER (PARTITION BY arrival ORDER BY n.domain NULLS LAST, n.company_id) = 1
