WITH counts AS (
    SELECT phrase, nullif(title_family, 'Other') AS family, count(DISTINCT job_id) AS n
    FROM (
        SELECT *, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
        FROM (SELECT *, regexp_extract_all(lower({{best_title}}), '[\pL\pN]+') AS words
            FROM {{real_postings}})
    )
    GROUP BY ALL
)
SELECT phrase, row_number() OVER (ORDER BY unclassified DESC, phrase) AS rank, * EXCLUDE (phrase)
FROM (
    SELECT phrase, coalesce(sum(n) FILTER (family IS NULL), 0)::BIGINT AS unclassified,
        coalesce(sum(n) FILTER (family IS NOT NULL), 0)::BIGINT AS classified,
        first(family ORDER BY n DESC, family) FILTER (family IS NOT NULL) AS top_family
    FROM counts GROUP BY phrase
)
WHERE unclassified > classified
QUALIFY rank <= 100
