SELECT
    p.site,
    p.move_index,
    p.side AS player,
    p.clock AS clock_seconds,
    own.clock - p.clock AS time_spent,
    previous.win AS win_percent_before,
    p.win AS win_percent,
    CASE WHEN previous.win - p.win IS NOT NULL THEN
        least(100, greatest(0, 103.1668 * exp(-0.04354 * (previous.win - p.win)) - 3.1669))
    END AS accuracy
FROM feed_ply p
LEFT JOIN feed_ply previous ON previous.site = p.site AND previous.move_index = p.move_index - 1
LEFT JOIN feed_ply own ON own.site = p.site AND own.move_index = p.move_index - 2
