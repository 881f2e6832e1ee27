-- Each coefficient is the slope on what the other predictor leaves unexplained of its own.
WITH observed AS (
    SELECT rating_level, accuracy AS y, ln(1 + think_time) AS t, ln(1 + clock_before::DOUBLE) AS c
    FROM ply
    WHERE accuracy IS NOT NULL AND base IS NOT NULL AND rating IS NOT NULL AND think_time >= 0
),
fit AS (
    SELECT
        rating_level,
        least(var_pop(own_t), var_pop(own_c)) > 1e-12 AS is_unique,
        if(is_unique, regr_slope(y, own_t), NULL) AS think_coef,
        if(is_unique, regr_slope(y, own_c), NULL) AS clock_coef
    FROM (
        SELECT *, t - c * nullif(regr_slope(t, c) OVER peers, 'NaN') AS own_t,
            c - t * nullif(regr_slope(c, t) OVER peers, 'NaN') AS own_c
        FROM observed
        WINDOW peers AS (PARTITION BY rating_level)
    )
    GROUP BY rating_level
)
SELECT rating_level, count(*) AS n_moves, avg(y - think_coef * t - clock_coef * c) AS intercept,
    think_coef, clock_coef, stddev_pop(y - think_coef * t - clock_coef * c) AS rmse
FROM observed JOIN fit USING (rating_level)
GROUP BY ALL
