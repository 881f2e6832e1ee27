WITH RECURSIVE link AS (
    SELECT DISTINCT year, speed, player, opponent FROM appearance WHERE player <> opponent
),
reach AS (
    SELECT year, speed, player, player AS origin FROM link
    UNION
    SELECT year, speed, opponent, origin
    FROM reach JOIN link USING (year, speed, player)
    WHERE origin < opponent
)
SELECT *, count(*) OVER (PARTITION BY year, speed, pool) AS pool_size
FROM (SELECT year, speed, player, min(origin) AS pool FROM reach GROUP BY ALL)
