WITH months AS (
    SELECT archive_month, rating_level, (archive_month || '-01')::DATE AS first_day,
        count(*) AS n_level,
        unnest(['UltraBullet', 'Bullet', 'Blitz', 'Rapid', 'Classic']) AS speed
    FROM (SELECT archive_month, rating_level FROM appearance)
    GROUP BY archive_month, rating_level
),
cells AS (
    SELECT months.*, count(game_no) AS n
    FROM months LEFT JOIN appearance USING (archive_month, rating_level, speed)
    GROUP BY ALL
)
SELECT
    archive_month,
    rating_level,
    speed,
    n AS n_appearances,
    n / n_level * 100 AS percentage,
    (
        SELECT o.n / o.n_level * 100 FROM cells o
        WHERE o.rating_level = c.rating_level AND o.speed = c.speed
            AND datediff('month', o.first_day, c.first_day) = 12
    ) AS percentage_year_before,
    (
        SELECT sum(o.n) / sum(o.n_level) * 100 FROM cells o
        WHERE o.rating_level = c.rating_level AND o.speed = c.speed
            AND datediff('month', o.first_day, c.first_day) BETWEEN 0 AND 11
    ) AS percentage_12_months,
    (
        SELECT 1 + count(*) FROM cells o
        WHERE o.rating_level = c.rating_level AND o.archive_month = c.archive_month AND o.n > c.n
    )::INT AS speed_rank
FROM cells c
