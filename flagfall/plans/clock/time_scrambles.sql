SELECT site, side, min(move_index) AS first_index, count(*)::INT AS n_moves,
    min(clock) AS min_clock, (count(*) FILTER (blunder))::INT AS n_blunders, score
FROM (
    SELECT *,
        move_index - 2 * row_number() OVER (PARTITION BY game_no, side ORDER BY move_index) AS run
    FROM ply
    WHERE analysed AND clock < 10
)
GROUP BY game_no, site, side, score, run
HAVING count(*) >= 3
