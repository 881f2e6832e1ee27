SELECT
    year,
    speed,
    game_stage,
    count(*) AS n_games,
    count(*) FILTER (ends_here) AS n_ended,
    avg(first_index) AS avg_first_index,
    list(n ORDER BY n)[(count(*) + 1) // 2]::INT AS median_plies
FROM (
    SELECT game_no, year, speed, game_stage, count(*) AS n, min(move_index) AS first_index,
        bool_or(move_index = n_plies - 1) AS ends_here
    FROM ply
    GROUP BY ALL
)
GROUP BY ALL
