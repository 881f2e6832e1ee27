WITH filled AS (
    SELECT 'time_control_share' AS report, year,
        count(DISTINCT (rating_level, speed)) AS n_rows, count(*) AS n_counted
    FROM appearance GROUP BY year
    UNION ALL
    SELECT 'blunders_by_year', year, count(DISTINCT (game_level, blunder_speed)), count(*)
    FROM game WHERE contains(moves, 'eval') GROUP BY year
    UNION ALL
    SELECT 'accuracy_by_time', year, count(DISTINCT (report_period, level_range, time_bin)),
        count(*)
    FROM reported_ply GROUP BY year
    UNION ALL
    SELECT 'accuracy_by_stage', year, count(DISTINCT (level_range, time_bin, game_stage)), count(*)
    FROM reported_ply GROUP BY year
),
expected AS (
    SELECT year,
        unnest(['time_control_share', 'blunders_by_year', 'accuracy_by_time', 'accuracy_by_stage'])
            AS report
    FROM (SELECT DISTINCT year FROM game)
)
SELECT report, year, coalesce(n_rows, 0) AS n_rows, coalesce(n_counted, 0) AS n_counted
FROM expected LEFT JOIN filled USING (report, year)
