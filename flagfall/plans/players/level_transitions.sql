WITH season AS (
    SELECT player, year,
        CASE WHEN avg(rating) < 1400 THEN 'Beginner' WHEN avg(rating) < 2000 THEN 'Intermediate'
            ELSE 'Expert' END AS level
    FROM appearance
    WHERE player IS NOT NULL AND rating IS NOT NULL
    GROUP BY player, year
)
SELECT *, n_players / sum(n_players) OVER (PARTITION BY year, from_level) AS level_share
FROM (
    SELECT s.year, s.level AS from_level, coalesce(later.level, 'Inactive') AS to_level,
        count(*) AS n_players
    FROM season s LEFT JOIN season later ON later.player = s.player AND later.year = s.year + 1
    WHERE s.year < (SELECT max(year) FROM game)
    GROUP BY ALL
)
