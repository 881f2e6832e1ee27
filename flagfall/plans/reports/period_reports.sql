SELECT selection, report,
    if(report = 'accuracy_by_time', level_range, narrow_band::VARCHAR) AS elo_band, time_bin,
    avg(white_view_accuracy) AS avg_accuracy, count(*) AS n_moves
FROM reported_ply
JOIN (VALUES ('2023-01', '2023-01'), ('2023q1', '2023-0[123]'), ('2017*', '2017.*'), ('*', '.*'))
    AS selections(selection, pattern) ON regexp_full_match(archive_month, pattern)
CROSS JOIN (VALUES ('accuracy_by_time'), ('accuracy_by_time_200')) AS reports(report)
GROUP BY ALL
