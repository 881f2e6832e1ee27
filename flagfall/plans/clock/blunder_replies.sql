SELECT
    rating_level,
    speed,
    CASE WHEN think_time <= 2 THEN 'quick' WHEN think_time > 2 THEN 'slow' ELSE 'unknown' END
        AS pace,
    count(*) AS n_replies,
    count(*) FILTER (blunder) AS n_returned,
    avg(blunder::INT) AS return_rate
FROM ply
WHERE analysed AND base IS NOT NULL AND rating IS NOT NULL AND follows_blunder
GROUP BY ALL
