SELECT
    archive_month,
    speed,
    count(*) AS n_games,
    count(*) FILTER (contains(moves, 'eval')) AS n_has_eval,
    count(*) FILTER (analysed) AS n_analysed,
    count(*) FILTER (contains(moves, '%clk')) AS n_clocked,
    count(*) FILTER (analysed AND contains(moves, '%clk')) AS n_usable,
    avg(analysed::INT) AS analysed_share
FROM game
GROUP BY ALL
