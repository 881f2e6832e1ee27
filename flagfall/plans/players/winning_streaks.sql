SELECT player, min(started) AS first_start, max(started) AS last_start, count(*) AS n_wins,
    avg(sign * (whiteelo::BIGINT - blackelo)) AS avg_rating_lead,
    count(DISTINCT started) AS n_starts
FROM (
    SELECT *, min(score) OVER (PARTITION BY player, started) AS worst,
        sum((score < 1)::INT) OVER (PARTITION BY player ORDER BY started) AS run
    FROM appearance
    WHERE player IS NOT NULL AND started IS NOT NULL AND score IS NOT NULL
)
WHERE worst = 1
GROUP BY player, run
HAVING count(*) >= 3
