SELECT skill_name, min_by(skill_category, alias_rank) AS skill_category,
    list(alias ORDER BY alias_rank) AS aliases
FROM skill_aliases
GROUP BY skill_name
