SELECT job_id, p.title_family AS old_family, coalesce(label, p.title_family) AS title_family
FROM {{real_postings}} p LEFT JOIN {{reply_labels}} USING (job_id)
WHERE coalesce(p.title_family, 'Other') = 'Other'
