SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY speed, has_increment) AS fate_share
FROM (
    SELECT
        speed,
        coalesce(inc, 0) > 0 AS has_increment,
        CASE
            WHEN rating IS NULL THEN 'unrated_mover'
            WHEN time_spent BETWEEN 0 AND 60 THEN if(accuracy IS NULL, 'kept_unscored', 'kept')
            WHEN time_spent < 0 THEN 'negative_time'
            WHEN time_spent > 60 THEN 'long_think'
            ELSE 'unknown_time'
        END AS fate,
        count(*) AS n_moves,
        avg(blunder::INT) AS blunder_rate
    FROM ply
    WHERE analysed
    GROUP BY ALL
)
