SELECT year, lower(rating_level) AS elo_band, time_bin, game_stage,
    avg(white_view_accuracy) AS avg_accuracy, count(*) AS n_moves, count(*) AS total_games
FROM reported_ply
GROUP BY ALL
