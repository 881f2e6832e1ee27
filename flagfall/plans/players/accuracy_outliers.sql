SELECT
    player,
    count(*) AS n_moves,
    avg(accuracy) AS avg_accuracy,
    avg(peer_mean) AS expected_accuracy,
    sqrt(sum(peer_variance)) / count(*) AS std_error,
    avg_accuracy - expected_accuracy > greatest(1, 3 * std_error) AS flagged
FROM (
    SELECT player, accuracy, avg(accuracy) OVER peers AS peer_mean,
        var_pop(accuracy) OVER peers AS peer_variance
    FROM ply
    WHERE accuracy IS NOT NULL AND rating IS NOT NULL
    WINDOW peers AS (PARTITION BY floor(rating / 200), speed)
)
WHERE player IS NOT NULL
GROUP BY player
HAVING count(*) >= 50
