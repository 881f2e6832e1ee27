SELECT
    sha256(game_key) AS game_id,
    count(*) AS n_rows,
    count(DISTINCT moves) + max((moves IS NULL)::INT) AS n_movetexts,
    count(*) FILTER (analysed) AS n_analysed,
    min(archive_month) AS first_month,
    max(archive_month) AS last_month
FROM game
GROUP BY game_key
HAVING count(*) > 1
