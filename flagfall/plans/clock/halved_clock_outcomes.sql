WITH opener AS (
    SELECT *, base > 0 AND clock <= (base + 1) // 2 AS halved
    FROM ply
    WHERE move_index < 2 AND clock IS NOT NULL AND base IS NOT NULL AND score IS NOT NULL
        AND rating BETWEEN 1 AND 4000
)
SELECT
    own.speed,
    own.halved,
    other.halved AS opponent_halved,
    count(*) AS n_sides,
    avg(own.score) AS avg_score,
    avg(1 / (1 + pow(10, (other.rating - own.rating) / 400))) AS expected_score,
    count(*) FILTER (own.score = 0 AND own.termination = 'Time forfeit') AS n_lost_on_time
FROM opener own JOIN opener other ON other.game_no = own.game_no AND other.side <> own.side
GROUP BY ALL
