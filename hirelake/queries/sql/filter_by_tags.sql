SELECT response_id, item_no, item ->> 'id' AS source_id, item ->> 'position' AS title_raw,
    len([tag FOR tag IN json_extract_string(item, '$.tags[*]') IF regexp_matches(lower(tag),
        'data engineer|data science|machine learning|ml|ai|backend|frontend|devops|python'
        || '|software engineer|product manager|pm|analyst|analytics')]) AS relevant_tags
FROM {{board_items: 'remoteok'}}
WHERE source_id <> '' AND title_raw <> '' AND relevant_tags >= 2
