-- Every alias is tried on every (text_id, description_raw) row.
SELECT text_id, skill_name, skill_category, skill_raw, length(preceding_text) + 1 AS "position",
    right(preceding_text, 200) AS lead_in
FROM (
    SELECT text_id, skill_name, skill_category, alias_rank, lower(alias) AS skill_raw,
        lower(description_raw) AS lowered,
        '(?s)^(|.*?[^a-z])' || regexp_escape(skill_raw) || '(?:[^a-z]|$)' AS pattern,
        regexp_extract(lowered, pattern, 1) AS preceding_text
    FROM ($x) JOIN skill_aliases ON contains(lower(description_raw), lower(alias))
)
WHERE regexp_matches(lowered, pattern)
QUALIFY alias_rank = min(alias_rank) OVER (PARTITION BY text_id, skill_name)
