SELECT text_id AS arrival, skill_name, skill_category, skill_raw, "position"
FROM {{mentions: SELECT arrival AS text_id, description_raw FROM {{records}}}}
