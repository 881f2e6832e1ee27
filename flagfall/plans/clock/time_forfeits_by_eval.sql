WITH verdict AS (
    SELECT game_no, max_by(coalesce(eval, if(mate LIKE '-%', -1000, 1000)), move_index) AS pawns
    FROM ply_text
    WHERE eval IS NOT NULL OR mate IS NOT NULL
    GROUP BY game_no
)
SELECT *, n_games / sum(n_games) OVER (PARTITION BY rating_level, speed) AS forfeit_share
FROM (
    SELECT
        rating_level,
        speed,
        CASE WHEN pawns IS NULL THEN 'unknown' WHEN sign * pawns >= 2 THEN 'winning'
            WHEN sign * pawns <= -2 THEN 'losing' ELSE 'level' END AS standing,
        count(*) AS n_games
    FROM appearance LEFT JOIN verdict USING (game_no)
    WHERE analysed AND termination = 'Time forfeit' AND score = 0 AND rating IS NOT NULL
    GROUP BY ALL
)
