WITH twentieth AS (
    SELECT *
    FROM ply
    WHERE move_index IN (38, 39) AND base IS NOT NULL AND score IS NOT NULL
        AND rating BETWEEN 1 AND 4000
),
sides AS (
    SELECT own.*, other.rating AS other_rating,
        if(own.side = 'White', other.eval, -own.eval) AS pawns,
        100 * own.clock::DOUBLE / nullif(own.clock::DOUBLE + other.clock, 0) AS percentage
    FROM twentieth own
    JOIN twentieth other ON other.game_no = own.game_no AND other.side <> own.side
)
SELECT
    speed,
    CASE WHEN pawns >= 1 THEN 'better' WHEN pawns <= -1 THEN 'worse' ELSE 'level' END AS standing,
    list_max([step FOR step IN [0, 35, 45, 55, 65] IF step <= percentage]) AS time_share_from,
    count(*) AS n_sides,
    avg(score) AS avg_score,
    avg(1 / (1 + pow(10, (other_rating - rating) / 400))) AS expected_score,
    count(*) FILTER (score = 0 AND termination = 'Time forfeit') AS n_lost_on_time
FROM sides
WHERE pawns IS NOT NULL AND percentage IS NOT NULL
GROUP BY ALL
