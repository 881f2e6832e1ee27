SELECT sha256(game_key) AS game_id, site, year, duration AS total_time_sec, speed AS share_speed,
    blunder_speed, game_level, coalesce(contains(moves, 'eval'), false) AS has_eval, analysed,
    n_double_marks::INT AS n_blunders
FROM game
