WITH loaded AS (
    SELECT archive_month, whiteelo, blackelo, moves, 'before' AS fate FROM games
    UNION ALL
    SELECT archive_month, whiteelo, blackelo, moves,
        CASE
            WHEN site IN ('', '?') THEN 'unidentified'
            WHEN row_number() OVER (PARTITION BY site ORDER BY dump_id, record_no) > 1
                OR site IN (SELECT site FROM games) THEN 'repeat'
            ELSE 'added'
        END
    FROM accepted_record
),
clocked AS (
    SELECT *, [
        try_cast(hms[1] * 3600 + hms[2] * 60 + hms[3] AS INT)
        FOR hms IN [
            string_split(nullif(regexp_extract(text, '%clk\s+(\d+:\d+:\d+)', 1), ''), ':')::DOUBLE[]
            FOR text IN array_pop_back(string_split(moves, '}'))
        ]
    ] AS clocks
    FROM loaded
)
SELECT
    archive_month[1:4]::INT AS year,
    count(*) FILTER (fate = 'before') AS n_before,
    count(*) FILTER (fate = 'added') AS n_added,
    count(*) FILTER (fate = 'repeat') AS n_repeats,
    count(*) FILTER (fate = 'unidentified') AS n_unidentified,
    2 * (n_before + n_added) AS n_appearances,
    coalesce(sum(len(string_split(moves, '??')) - 1)
        FILTER (fate IN ('before', 'added') AND contains(moves, 'eval')), 0)::BIGINT AS n_blunders,
    coalesce(sum(len([
        n FOR n IN range(3, len(clocks) + 1)
        IF clocks[n - 2] - clocks[n] BETWEEN 0 AND 60 AND if(n % 2 = 1, whiteelo, blackelo) NOT NULL
    ])) FILTER (fate IN ('before', 'added') AND contains(moves, '%eval')), 0)::BIGINT AS n_moves
FROM clocked
GROUP BY year
