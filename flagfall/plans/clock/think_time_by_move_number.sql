SELECT
    rating_level,
    speed,
    move_index // 2 + 1 AS move_number,
    count(*) AS n_moves,
    avg(think_time) AS avg_seconds,
    try_cast(list(think_time ORDER BY think_time)[(count(*) + 1) // 2] AS INT) AS median_seconds,
    try_cast(list(think_time ORDER BY think_time)[(9 * count(*) + 9) // 10] AS INT) AS p90_seconds
FROM ply
WHERE base IS NOT NULL AND rating IS NOT NULL AND think_time >= 0
GROUP BY ALL
