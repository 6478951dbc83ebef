SELECT min_by(a.skill_category, a.alias_rank) FROM skill_aliases a WHERE a.skill_name = $x
