WITH sides AS (
    SELECT *, 'rising' AS side, -momentum AS sort_key, momentum > 1.1 AS passes FROM {{skill_momentum}}
    UNION ALL
    SELECT *, 'declining', momentum, momentum < 0.9 FROM {{skill_momentum}}
), eligible AS (
    SELECT * FROM sides QUALIFY passes OR count(*) FILTER (passes) OVER (PARTITION BY scope, side) < 3
)
SELECT scope, side, row_number() OVER (PARTITION BY scope, side ORDER BY sort_key, skill_name) AS rank,
    skill_name, cnt_7d, cnt_30d, momentum
FROM eligible
QUALIFY rank <= 8
