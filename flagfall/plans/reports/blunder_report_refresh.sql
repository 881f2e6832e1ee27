WITH counted AS (
    SELECT
        *,
        len(string_split(moves, '??')) - 1 AS n,
        regexp_extract(timecontrol, '^ *(\d{1,7}) *\+ *(\d{1,7}) *$', ['base', 'inc']) AS parts,
        nullif(parts['base'], '')::INT + 40 * nullif(parts['inc'], '')::INT AS duration
    FROM (
        SELECT *, false AS revised FROM games
        UNION ALL BY NAME
        SELECT *, true AS revised FROM revised_game
    )
    WHERE contains(moves, 'eval')
)
SELECT
    archive_month[1:4] AS "Date",
    CASE
        WHEN whiteelo < 1400 OR blackelo < 1400 THEN 'Beginner'
        WHEN whiteelo < 2000 OR blackelo < 2000 THEN 'Intermediate' ELSE 'Expert'
    END AS PlayerElo,
    CASE
        WHEN duration < 30 THEN 'Ultra Bullet' WHEN duration < 180 THEN 'Bullet'
        WHEN duration < 500 THEN 'Blitz' WHEN duration < 1500 THEN 'Rapid' ELSE 'Classic'
    END AS TimeControlLevel,
    count(*) FILTER (NOT revised) AS games_before,
    sum(if(revised, 0, n))::BIGINT AS blunders_before,
    count(*) FILTER (revised) AS TotalGames,
    sum(if(revised, n, 0))::BIGINT AS TotalBlunders,
    coalesce(avg(n) FILTER (revised), 0) AS AverageBlunders
FROM counted
GROUP BY ALL
