SELECT
    archive_month[1:4] AS "Date",
    game_level AS PlayerElo,
    blunder_speed AS TimeControlLevel,
    count(*) AS TotalGames,
    sum(n_double_marks)::BIGINT AS TotalBlunders,
    avg(n_double_marks) AS AverageBlunders
FROM game
WHERE contains(moves, 'eval')
GROUP BY ALL
