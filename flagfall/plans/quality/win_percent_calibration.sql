SELECT
    game_level AS rating_level,
    least(95, 5 * floor(win / 5))::INT AS win_from,
    count(*) AS n_plies,
    avg(win) AS predicted,
    avg(100 * white_score) AS observed,
    avg(pow(win / 100 - white_score, 2)) AS brier
FROM ply
WHERE eval IS NOT NULL AND white_score IS NOT NULL AND whiteelo IS NOT NULL AND blackelo IS NOT NULL
GROUP BY ALL
