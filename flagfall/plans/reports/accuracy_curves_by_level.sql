SELECT report_period AS period, level_range AS elo_band, rating_level AS label, time_bin,
    avg(white_view_accuracy) AS avg_accuracy
FROM reported_ply
GROUP BY ALL
