WITH spaced AS (
    SELECT *, epoch_us(played_at) AS micros,
        coalesce(micros - lag(micros) OVER (PARTITION BY player ORDER BY micros) > 600000000, true)
            AS opens
    FROM message
    WHERE player IS NOT NULL AND played_at IS NOT NULL
)
SELECT
    player,
    make_timestamp(min(micros)) AS session_start,
    make_timestamp(max(micros)) AS session_end,
    count(DISTINCT site) AS n_games,
    count(DISTINCT (site, move_index)) AS n_moves
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY player ORDER BY micros) AS sitting FROM spaced)
GROUP BY player, sitting
