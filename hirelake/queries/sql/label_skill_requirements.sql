SELECT text_id AS arrival, skill_name, is_required, confidence_score
FROM {{labelled_mentions: SELECT arrival AS text_id, description_raw FROM {{records}}}}
