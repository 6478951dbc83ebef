-- Goes through the relation claims (arrival, id, content) one row at a time.
WITH RECURSIVE contested AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY arrival) AS turn FROM (
        SELECT * FROM claims
        QUALIFY count(*) OVER (PARTITION BY id) > 1 OR count(*) OVER (PARTITION BY content) > 1)
), walk (turn, blocked, ids, contents) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT c.turn, list_contains(ids, id) OR list_contains(contents, content) AS is_blocked,
        CASE WHEN is_blocked THEN ids ELSE list_append(ids, id) END,
        CASE WHEN is_blocked THEN contents ELSE list_append(contents, content) END
    FROM walk JOIN contested c ON c.turn = walk.turn + 1
)
SELECT * FROM claims
WHERE arrival NOT IN (SELECT arrival FROM walk JOIN contested USING (turn) WHERE blocked)
