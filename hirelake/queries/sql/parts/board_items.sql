SELECT * EXCLUDE (body, items), unnest(range(len(items))) AS item_no, unnest(items) AS item
FROM (
    SELECT *, CASE board
        WHEN 'remoteok' THEN json_extract(body, '$[*]')
        WHEN 'arbeitnow' THEN json_extract(body, '$.data[*]')
        WHEN 'themuse' THEN json_extract(body, '$.results[*]')
        WHEN 'adzuna' THEN json_extract(body, '$.results[*]')
        WHEN 'serpapi' THEN json_extract(body, '$.jobs_results[*]')
        ELSE json_extract(body, '$.jobs[*]') END AS items
    FROM (
        SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
        FROM feed_responses WHERE board = $x
    )
)
