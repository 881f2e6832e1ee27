SELECT site, move_index, side, notation AS move_notation, win_drop, clock AS clock_seconds,
    time_spent, game_stage
FROM (SELECT *, max(win_drop) OVER (PARTITION BY game_no) AS largest FROM ply WHERE analysed)
WHERE largest > 0 AND win_drop >= largest - 1e-9
QUALIFY row_number() OVER (PARTITION BY game_no ORDER BY move_index) = 1
