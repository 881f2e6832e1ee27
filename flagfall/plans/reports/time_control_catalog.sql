SELECT
    timecontrol,
    count(*) AS n_games,
    base AS start_sec,
    inc AS inc_sec,
    duration AS total_time_sec,
    speed AS share_speed,
    blunder_speed,
    coalesce(duration BETWEEN 480 AND 499, false) AS schemes_differ
FROM game
WHERE timecontrol IS NOT NULL
GROUP BY ALL
