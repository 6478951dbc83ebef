SELECT coalesce(list(s.skill_name ORDER BY s.skill_name), []) FROM job_skills s WHERE s.job_id = $x
