SELECT
    speed,
    (50 * floor(gap / 50))::INT AS gap_from,
    count(*) AS n_games,
    count(*) FILTER (result = '1/2-1/2') AS n_draws,
    count(*) FILTER (gap < 0 AND result = '1-0' OR gap > 0 AND result = '0-1') AS n_upsets,
    avg(white_score) AS white_score,
    avg(1 / (1 + pow(10, -gap / 400))) AS expected_score
FROM (SELECT *, whiteelo::BIGINT - blackelo AS gap FROM game WHERE white_score IS NOT NULL)
WHERE whiteelo BETWEEN 1 AND 4000 AND blackelo BETWEEN 1 AND 4000
GROUP BY ALL
