SELECT
    coalesce(ply.year::VARCHAR, 'ALL') AS year,
    coalesce(ply.rating_level, 'ALL') AS rating_level,
    coalesce(ply.speed, 'ALL') AS speed,
    coalesce(ply.game_stage, 'ALL') AS game_stage,
    count(*) AS n_moves,
    count(*) FILTER (blunder) AS n_blunders,
    100 * avg(blunder::INT) AS blunders_per_100,
    count(DISTINCT known_site) AS n_sites
FROM ply
WHERE analysed AND rating IS NOT NULL
GROUP BY CUBE (ply.year, ply.rating_level, ply.speed, ply.game_stage)
HAVING count(*) > 0
