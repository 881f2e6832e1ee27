SELECT
    rating_level,
    speed,
    list_max([step FOR step IN [0, 5, 10, 20, 30, 60, 120, 300] IF step <= clock_before])
        AS clock_from,
    count(*) AS n_moves,
    count(*) FILTER (blunder) AS n_blunders,
    avg(blunder::INT) AS blunder_rate,
    avg(accuracy) AS avg_accuracy
FROM ply
WHERE analysed AND base IS NOT NULL AND rating IS NOT NULL AND clock_before IS NOT NULL
GROUP BY ALL
