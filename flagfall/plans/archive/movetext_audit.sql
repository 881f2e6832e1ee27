SELECT site, archive_month, analysed, n_plies::INT AS n_plies, count(*)::INT AS n_out_of_step,
    min(move_index) AS first_bad_index
FROM (
    SELECT *, regexp_replace(text, '^\s+', '') AS written,
        (move_index // 2 + 1) || if(side = 'White', '.', '...') AS expected
    FROM ply
)
WHERE NOT starts_with(written, expected) OR starts_with(written, expected || '.')
GROUP BY game_no, site, archive_month, analysed, n_plies
