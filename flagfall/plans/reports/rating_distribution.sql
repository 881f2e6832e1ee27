SELECT
    *,
    sum(n_appearances) OVER (PARTITION BY year, speed, color ORDER BY elo_band)
        / sum(n_appearances) OVER (PARTITION BY year, speed, color) AS cumulative_share
FROM (
    SELECT year, speed, side AS color, rating // 200 * 200 AS elo_band,
        count(*) AS n_appearances, avg(rating) AS avg_rating
    FROM appearance
    WHERE rating IS NOT NULL
    GROUP BY ALL
)
