WITH ahead AS (
    SELECT a.rating_level, a.speed, a.score, game_stage, n_plies - 1 - move_index AS plies_left
    FROM appearance a JOIN ply USING (game_no)
    WHERE a.rating IS NOT NULL AND a.score IS NOT NULL
        AND (a.sign * eval >= 3 OR (mate LIKE '-%') = (a.side = 'Black'))
    QUALIFY row_number() OVER (PARTITION BY game_no, a.side ORDER BY move_index) = 1
)
SELECT
    rating_level,
    speed,
    game_stage,
    count(*) AS n_sides,
    count(*) FILTER (score = 1) AS n_won,
    count(*) FILTER (score = 0.5) AS n_drawn,
    count(*) FILTER (score = 0) AS n_lost,
    avg(plies_left) AS avg_plies_left
FROM ahead
GROUP BY ALL
