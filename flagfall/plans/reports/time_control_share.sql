SELECT
    year,
    rating_level AS RatingLevel,
    speed AS TimeCategory,
    count(*) AS "count",
    (sum(count(*)) OVER (PARTITION BY year, rating_level))::BIGINT AS total_count,
    count(*) / total_count * 100 AS percentage
FROM appearance
GROUP BY year, rating_level, speed
