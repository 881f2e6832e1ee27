SELECT *, n_games / sum(n_games) OVER (PARTITION BY year) AS year_share
FROM (
    SELECT
        year,
        datediff('month', started, (archive_month || '-01')::DATE)::INT AS months_late,
        count(*) AS n_games,
        count(*) FILTER (year(started) <> year) AS n_other_year
    FROM game
    GROUP BY ALL
)
