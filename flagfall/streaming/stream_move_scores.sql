SELECT
    p.site,
    p.side,
    count(*) AS n_moves,
    count(previous.win - p.win) AS n_scored,
    avg(least(100, greatest(
        0, 103.1668 * exp(-0.04354 * if(p.side = 'White', 1, -1) * (previous.win - p.win)) - 3.1669
    ))) FILTER (previous.win - p.win IS NOT NULL) AS avg_accuracy,
    count(*) FILTER (p.blunder) AS n_blunders,
    last(p.clock ORDER BY p.move_index) FILTER (p.clock IS NOT NULL) AS last_clock
FROM feed_ply p
LEFT JOIN feed_ply previous ON previous.site = p.site AND previous.move_index = p.move_index - 1
GROUP BY ALL
