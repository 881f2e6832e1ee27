SELECT
    site,
    archive_month,
    side,
    count(*) FILTER (move_index < 2 AND base > 0 AND clock <= (base + 1) // 2) > 0 AS starts_halved,
    (count(*) FILTER (think_time < -1))::INT AS n_gains,
    max(-think_time) FILTER (think_time < -1) AS largest_gain
FROM ply
WHERE base IS NOT NULL
GROUP BY game_no, site, archive_month, side
HAVING starts_halved OR n_gains > 0
