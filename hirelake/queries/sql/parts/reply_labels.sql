WITH batches AS (
    SELECT DISTINCT batch_id, job_ids,
        regexp_replace({{trimmed: reply}}, '(?s)^```[a-z]*(.*?)(?:```)?$', '\1') AS unfenced,
        json_extract(CASE WHEN json_valid(unfenced) THEN unfenced END, '$[*]') AS answers
    FROM classifier_replies
), labels AS (
    SELECT batch_id, job_id, CASE WHEN list_bool_and([json_exists(a, '$.id') FOR a IN answers])
        THEN [(a ->> 'family') FOR a IN answers IF (a ->> 'id') = job_id][-1] END AS family
    FROM (SELECT *, unnest(job_ids) AS job_id FROM batches)
)
SELECT job_id, coalesce(min_by(family, batch_id) FILTER (family IN ('Data Engineering', 'Data Science',
    'ML Engineering', 'Software Engineering', 'Product Management', 'Design', 'Marketing',
    'Operations', 'Sales', 'Finance', 'HR')), 'Other') AS label
FROM labels GROUP BY job_id
