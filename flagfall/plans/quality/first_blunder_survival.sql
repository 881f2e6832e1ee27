SELECT *, product(1 - n_first_blunders / n_at_risk)
    OVER (PARTITION BY rating_level, speed ORDER BY move_no) AS survival
FROM (
    SELECT rating_level, speed, (move_index // 2 + 1)::INT AS move_no, count(*) AS n_at_risk,
        count(*) FILTER (blunder) AS n_first_blunders
    FROM (
        SELECT * FROM ply
        WHERE rating IS NOT NULL
        WINDOW own AS (PARTITION BY game_no, side)
        QUALIFY move_index <= max(move_index) FILTER (contains(text, '%eval')) OVER own
            AND move_index <= coalesce(min(move_index) FILTER (blunder) OVER own, move_index)
    )
    GROUP BY ALL
)
