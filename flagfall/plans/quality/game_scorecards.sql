SELECT
    a.site,
    side,
    a.rating,
    count(move_index)::INT AS n_moves,
    (count(*) FILTER (mark = '?!'))::INT AS n_inaccuracies,
    (count(*) FILTER (mark = '?'))::INT AS n_mistakes,
    (count(*) FILTER (blunder))::INT AS n_blunders,
    avg(accuracy) AS avg_accuracy,
    avg(greatest(
        0, 100 * a.sign * (least(10, greatest(-10, eval_before)) - least(10, greatest(-10, eval)))
    )) FILTER (accuracy IS NOT NULL) AS avg_cp_loss
FROM appearance a LEFT JOIN ply USING (game_no, side)
WHERE a.analysed
GROUP BY game_no, side, a.site, a.rating
