WITH favourite AS (
    SELECT player, speed AS favourite_speed
    FROM appearance
    GROUP BY player, speed
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, speed) = 1
)
SELECT
    player,
    title,
    count(*) AS n_games,
    count(*) FILTER (score = 1) AS n_wins,
    count(*) FILTER (score = 0.5) AS n_draws,
    count(*) FILTER (score = 0) AS n_losses,
    count(DISTINCT opponent) AS n_opponents,
    max(rating) AS peak_rating,
    first(rating ORDER BY started DESC, rating DESC)
        FILTER (started IS NOT NULL AND rating IS NOT NULL) AS last_rating,
    favourite_speed
FROM appearance JOIN favourite USING (player) LEFT JOIN accounts ON username = player
GROUP BY ALL
