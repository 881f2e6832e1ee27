WITH starts AS (
    SELECT
        player,
        started,
        coalesce(bool_or(score = 0), false) AS lost,
        coalesce(epoch(started - lag(started) OVER history) > 1800, true) AS opens
    FROM appearance
    WHERE player IS NOT NULL AND started IS NOT NULL
    GROUP BY player, started
    WINDOW history AS (PARTITION BY player ORDER BY started)
),
placed AS (
    SELECT player, started, least(20, row_number() OVER sitting)::INT AS place,
        lag(lost, 1, false) OVER sitting AS after_loss
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY player ORDER BY started) AS n FROM starts)
    WINDOW sitting AS (PARTITION BY player, n ORDER BY started)
),
play AS (
    SELECT game_no, side, count(*) AS n_own, count(*) FILTER (blunder) AS n_blunders
    FROM ply
    WHERE analysed
    GROUP BY ALL
)
SELECT place AS game_no, after_loss, count(*) AS n_games, avg(score) AS avg_score,
    coalesce(sum(n_own), 0)::BIGINT AS n_moves, sum(n_blunders) / sum(n_own) AS blunder_rate
FROM appearance JOIN placed USING (player, started) LEFT JOIN play USING (game_no, side)
GROUP BY place, after_loss
