SELECT request, job_id, title_raw, len(skills) AS skill_count
FROM (SELECT *, {{skill_names: p.job_id}} AS skills FROM {{open_postings}} p)
JOIN (VALUES (1, ['Quillon', 'TQL']), (2, ['Brava', 'BravaScript', 'Orb8']), (3, ['Quillon', 'tql']))
    AS requests (request, wanted) ON list_has_all(skills, wanted)
