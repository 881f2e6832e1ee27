WITH trouble AS (
    SELECT game_no, side, bool_or(clock < base / 10) AS in_trouble
    FROM ply
    WHERE clock IS NOT NULL AND base IS NOT NULL
    GROUP BY ALL
)
SELECT
    rating_level,
    speed,
    own.in_trouble,
    other.in_trouble AS opponent_in_trouble,
    count(*) AS n_sides,
    avg(score) AS avg_score,
    count(*) FILTER (score = 0 AND termination = 'Time forfeit') AS n_lost_on_time
FROM appearance a
JOIN trouble own ON own.game_no = a.game_no AND own.side = a.side
JOIN trouble other ON other.game_no = a.game_no AND other.side <> a.side
WHERE score IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
