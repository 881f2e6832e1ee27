SELECT *, n_games / sum(n_games) OVER (PARTITION BY archive_month) AS month_share
FROM (
    SELECT
        archive_month,
        CASE
            WHEN known_site IS NULL THEN 'no_site'
            WHEN started IS NULL THEN 'bad_start'
            WHEN (whiteelo BETWEEN 1 AND 4000 AND blackelo BETWEEN 1 AND 4000) IS NOT TRUE
                THEN 'bad_rating'
            WHEN base IS NULL AND timecontrol IS DISTINCT FROM '-' THEN 'bad_time_control'
            WHEN regexp_full_match(coalesce(moves, ''), '\s*') THEN 'no_moves'
            WHEN white_score IS NULL THEN 'unfinished'
            WHEN regexp_extract_all(moves, '\S+')[-1] <> result THEN 'result_mismatch'
            ELSE 'ok'
        END AS verdict,
        count(*) AS n_games
    FROM game
    GROUP BY ALL
)
