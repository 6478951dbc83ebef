SELECT label AS title_family, count(*) AS postings,
    row_number() OVER (ORDER BY count(*) DESC, label) AS rank
FROM {{real_postings}} p JOIN {{reply_labels}} USING (job_id)
WHERE coalesce(p.title_family, 'Other') = 'Other'
GROUP BY label
