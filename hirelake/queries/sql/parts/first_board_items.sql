SELECT * FROM {{board_items: $x}}
WHERE (item ->> 'id') <> ''
QUALIFY row_number() OVER (
    PARTITION BY run_id, CASE WHEN board = 'adzuna' THEN country END, item ->> 'id'
    ORDER BY response_id, item_no) = 1
