SELECT year, lower(rating_level) AS elo_band, think_time AS time_bin, game_stage,
    avg(accuracy) AS avg_accuracy, count(*) AS n_moves, count(DISTINCT game_key) AS total_games
FROM ply
WHERE analysed AND rating IS NOT NULL AND think_time BETWEEN 0 AND 60
GROUP BY ALL
