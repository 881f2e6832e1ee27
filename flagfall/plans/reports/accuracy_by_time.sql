SELECT report_period AS period, level_range AS elo_band, time_bin,
    avg(white_view_accuracy) AS avg_accuracy, count(*) AS n_moves
FROM reported_ply
GROUP BY ALL
