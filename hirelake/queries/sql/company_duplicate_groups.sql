WITH RECURSIVE traits AS (
    SELECT company_id, 'name' AS kind,
        array_to_string(if(runs[-1] IN ('inc', 'ltd', 'llc', 'gmbh'), array_pop_back(runs), runs), '') AS trait
    FROM (SELECT company_id, regexp_extract_all(
        lower(unnest(list_append(company_aliases, company_name))), '[\pL\pN]+') AS runs FROM companies)
    UNION
    SELECT company_id, 'register', crunchbase_id FROM companies
), links AS MATERIALIZED (
    SELECT a.company_id AS member, b.company_id AS neighbour
    FROM traits a JOIN traits b USING (kind, trait) WHERE trait <> ''
), reach (company_id, member) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT company_id, neighbour FROM reach JOIN links USING (member)
)
SELECT reach.company_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
    count(job_id) AS group_postings
FROM reach LEFT JOIN {{open_postings}} p ON p.company_id = member
GROUP BY ALL
