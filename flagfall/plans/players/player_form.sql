SELECT DISTINCT ON (player, play_date)
    player,
    play_date,
    count(*) OVER that_day AS n_moves,
    avg(accuracy) OVER that_day AS avg_accuracy,
    count(*) OVER thirty_days AS n_moves_30d,
    avg(accuracy) OVER thirty_days AS avg_accuracy_30d
FROM (SELECT *, started::DATE AS play_date FROM ply)
WHERE accuracy IS NOT NULL AND player IS NOT NULL AND started IS NOT NULL
WINDOW
    that_day AS (PARTITION BY player, play_date),
    thirty_days AS (PARTITION BY player ORDER BY play_date RANGE INTERVAL 29 DAYS PRECEDING)
