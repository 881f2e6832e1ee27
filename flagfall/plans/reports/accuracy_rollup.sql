SELECT period, level_range AS elo_band, time_bin, avg(white_view_accuracy) AS avg_accuracy,
    count(*) AS n_moves, count(white_view_accuracy) AS n_scored
FROM (
    SELECT *, unnest([archive_month, quarter, archive_month[1:4], 'all']) AS period
    FROM reported_ply
)
GROUP BY ALL
