SELECT site, archive_month, analysed, coalesce(length(moves), 0)::INT AS moves_length,
    count(*) OVER (PARTITION BY site) AS n_copies
FROM game
WHERE known_site IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site ORDER BY analysed DESC, moves_length DESC, archive_month
) = 1
