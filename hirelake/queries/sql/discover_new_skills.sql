WITH clauses AS MATERIALIZED (
    SELECT *, row_number() OVER () AS clause_id
    FROM (SELECT job_id, company_id,
        unnest(string_split(regexp_replace(lower(description_cleaned), '[.:;!?]( |$)', chr(1) || '\1', 'g'),
            chr(1))) AS clause
        FROM {{real_postings}})
), entries AS MATERIALIZED (
    SELECT job_id, company_id, clause_id,
        trim(unnest(string_split(replace(replace(clause, ' / ', ' , '), ' / ', ' , '), ',')), ' ') AS entry
    FROM clauses
), known AS MATERIALIZED (
    SELECT text_id AS entry
    FROM {{mentions: SELECT DISTINCT entry AS text_id, entry AS description_raw FROM entries}}
)
SELECT entry AS term, count(DISTINCT job_id) AS postings, count(DISTINCT company_id) AS companies
FROM entries ANTI JOIN known USING (entry)
WHERE len(regexp_extract_all(entry, '[^ ]+')) BETWEEN 1 AND 3
    AND clause_id IN (SELECT clause_id FROM entries SEMI JOIN known USING (entry))
GROUP BY entry
HAVING count(DISTINCT company_id) >= 2
