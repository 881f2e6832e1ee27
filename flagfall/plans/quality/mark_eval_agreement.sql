SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY year, by_mark) AS mark_share
FROM (
    SELECT
        year,
        CASE WHEN blunder THEN 'blunder' WHEN mark = '?' THEN 'mistake'
            WHEN mark = '?!' THEN 'inaccuracy' ELSE 'none' END AS by_mark,
        CASE WHEN win_drop >= 15 THEN 'blunder' WHEN win_drop >= 10 THEN 'mistake'
            WHEN win_drop >= 5 THEN 'inaccuracy' WHEN win_drop < 5 THEN 'none'
            ELSE 'unscored' END AS by_eval,
        count(*) AS n_moves
    FROM ply
    WHERE analysed
    GROUP BY ALL
)
