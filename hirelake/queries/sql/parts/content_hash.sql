sha256(coalesce(company_id, 'unknown') || '|' || array_to_string({{opening}}[2:], '|'))
