SELECT
    site,
    last_index,
    result,
    n_missing::INT AS n_missing,
    CASE WHEN result IS NULL THEN 'open' WHEN n_missing > 0 THEN 'gaps' ELSE 'complete' END
        AS status,
    CASE WHEN status = 'complete' THEN plies || ' ' || result END AS moves
FROM (
    SELECT
        site,
        max(move_index) AS last_index,
        last(result ORDER BY move_index) AS result,
        max(move_index)::BIGINT + 1 - count(*) FILTER (text <> '') AS n_missing,
        string_agg(text, ' ' ORDER BY move_index) AS plies
    FROM feed_ply
    GROUP BY site
)
