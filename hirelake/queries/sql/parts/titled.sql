SELECT * EXCLUDE (title_words) REPLACE (coalesce(nullif(seniority_level, ''), CASE
        WHEN title_words && ['intern'] THEN 'intern'
        WHEN title_words && ['junior', 'associate', 'i'] THEN 'junior'
        WHEN title_words && ['staff', 'lead'] THEN 'staff'
        WHEN title_words && ['principal', 'distinguished', 'director'] THEN 'principal'
        WHEN title_words && ['senior', 'sr', 'iii', 'iv'] THEN 'senior'
        ELSE 'mid' END) AS seniority_level),
    (SELECT coalesce(min_by(title_family, rule_rank), 'Other') FROM title_rules
        WHERE contains(lower(title_normalized), keyword)) AS title_family
FROM (
    SELECT *, {{clean_title: title_raw}} AS title_normalized,
        regexp_extract_all(lower(title_normalized), '[\pL\pN_]+') AS title_words
    FROM $x
)
