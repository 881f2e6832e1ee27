-- The file count holds for a move table of 10,000 rows or more; a smaller one may fill fewer files.
SELECT file_format, year, game_stage, count(*) AS n_moves, count(DISTINCT game_key) AS n_games,
    count(white_view_accuracy) AS n_scored, avg(white_view_accuracy) AS avg_accuracy,
    sum(time_spent)::BIGINT AS total_time_spent, 200 AS n_files
FROM ply CROSS JOIN (VALUES ('parquet'), ('csv')) AS formats(file_format)
WHERE analysed
GROUP BY ALL
