SELECT
    site,
    move_index,
    total_captures,
    if(side = 'White', white_king_moves, black_king_moves) AS player_king_moves,
    greatest(white_king_moves, black_king_moves) AS max_king_moves_so_far,
    CASE WHEN max_king_moves_so_far >= 2 THEN 'end'
        WHEN total_captures >= 5 THEN 'middle' ELSE 'beginning' END AS game_stage
FROM (
    SELECT
        *,
        count(*) FILTER (contains(notation, 'x')) OVER so_far AS total_captures,
        count(*) FILTER (notation LIKE 'K%' AND side = 'White') OVER so_far AS white_king_moves,
        count(*) FILTER (notation LIKE 'K%' AND side = 'Black') OVER so_far AS black_king_moves
    FROM feed_ply
    WINDOW so_far AS (PARTITION BY site ORDER BY move_index)
)
