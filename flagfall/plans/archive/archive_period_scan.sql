SELECT read_scope, period, count(*) AS n_games, count(*) FILTER (analysed) AS n_analysed,
    count(DISTINCT known_site) AS n_sites, sum(coalesce(length(moves), 0))::BIGINT AS moves_chars
FROM (
    SELECT *, unnest(['month', 'year', 'all']) AS read_scope,
        unnest([archive_month, archive_month[1:4], 'all']) AS period
    FROM game
)
GROUP BY ALL
