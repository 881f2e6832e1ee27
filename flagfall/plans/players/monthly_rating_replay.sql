WITH RECURSIVE pairing AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY archive_month) AS step, archive_month, player, opponent,
        score
    FROM appearance
    WHERE player <> opponent AND score IS NOT NULL
),
standing(step, player, archive_month, n_games, rating_before, rating_after) AS (
    SELECT DISTINCT 0, player, NULL::VARCHAR, 0::BIGINT, 1500::DOUBLE, 1500::DOUBLE
    FROM pairing
    UNION ALL
    SELECT
        own.step + 1,
        own.player,
        max(p.archive_month),
        count(score),
        own.rating_after,
        own.rating_after + 32 / greatest(1, count(score) / 10) * coalesce(
            sum(score - 1 / (1 + pow(10, (other.rating_after - own.rating_after) / 400))), 0
        )
    FROM standing own
    LEFT JOIN pairing p ON p.step = own.step + 1 AND p.player = own.player
    LEFT JOIN standing other ON other.player = p.opponent
    WHERE own.step < (SELECT max(step) FROM pairing)
    GROUP BY own.step, own.player, own.rating_after
)
SELECT * EXCLUDE (step) FROM standing WHERE n_games > 0
