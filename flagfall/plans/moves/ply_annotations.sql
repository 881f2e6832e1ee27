SELECT site, move_index, side AS player, rating AS player_elo, notation AS move_notation,
    contains(notation, 'x') AS is_capture, notation LIKE 'K%' AS is_king_move, eval AS eval_pawns,
    clock_text AS clock, ply.clock AS clock_seconds
FROM ply
