SELECT
    base AS base_seconds,
    rating_level,
    game_stage,
    count(*) FILTER (inc = 0) AS n_without,
    count(*) FILTER (inc > 0) AS n_with,
    avg(blunder::INT) FILTER (inc = 0) AS rate_without,
    avg(blunder::INT) FILTER (inc > 0) AS rate_with,
    rate_with / nullif(rate_without, 0) AS rate_ratio
FROM ply
WHERE analysed AND base IS NOT NULL AND rating IS NOT NULL
GROUP BY base, rating_level, game_stage
HAVING n_without > 0 AND n_with > 0
