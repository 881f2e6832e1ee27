WITH stratum AS (
    SELECT player, year, speed, min(duration) AS duration, count(*) AS n, sum(blunder::INT) AS b
    FROM ply
    WHERE analysed AND base IS NOT NULL AND player IS NOT NULL
    GROUP BY player, year, speed
),
overall AS (SELECT speed, sum(b) / sum(n) AS rate FROM stratum GROUP BY speed)
SELECT
    f.speed AS faster_speed,
    s.speed AS slower_speed,
    count(DISTINCT f.player) AS n_players,
    sum(f.n)::BIGINT AS n_faster,
    sum(s.n)::BIGINT AS n_slower,
    sum(f.b * s.n / (f.n + s.n)) / nullif(sum(s.b * f.n / (f.n + s.n)), 0) AS within_ratio,
    any_value(fast.rate / nullif(slow.rate, 0)) AS crude_ratio
FROM stratum f
JOIN stratum s ON f.player = s.player AND f.year = s.year AND f.duration < s.duration
JOIN overall fast ON fast.speed = f.speed
JOIN overall slow ON slow.speed = s.speed
GROUP BY f.speed, s.speed
