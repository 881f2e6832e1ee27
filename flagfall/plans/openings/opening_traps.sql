WITH trap AS (
    SELECT
        game_no,
        list_position([contains(mark, '??') FOR mark IN marks], true) AS place,
        if(place % 2 = 1, 'White', 'Black') AS side,
        array_to_string(move_list[1:place], ' ') AS line
    FROM listed_game
    WHERE analysed
)
SELECT
    rating_level,
    (row_number() OVER (PARTITION BY rating_level ORDER BY count(*) DESC, line))::INT AS trap_rank,
    line,
    count(*) AS n_games,
    avg(score) AS avg_score
FROM trap JOIN appearance USING (game_no, side)
WHERE place > 0 AND rating IS NOT NULL
GROUP BY rating_level, line
QUALIFY trap_rank <= 50
