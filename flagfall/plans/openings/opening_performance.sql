WITH opening AS (
    SELECT
        opening_id,
        opening_name,
        [
            rtrim(token, '?!')
            FOR token IN regexp_split_to_array(regexp_replace(moves, '\{[^}]*\}?', ' ', 'g'), '\s+')
            IF NOT regexp_full_match(token, '|\d+\.+|1-0|0-1|1/2-1/2|\*')
        ] AS line
    FROM openings
),
named AS (
    SELECT game_no, opening_id, opening_name
    FROM (SELECT game_no, move_list, generate_subscripts(move_list, 1) AS depth FROM listed_game)
    JOIN opening ON line = move_list[1:depth]
    QUALIFY row_number() OVER (PARTITION BY game_no ORDER BY depth DESC, opening_id) = 1
)
SELECT
    opening_id,
    opening_name,
    count(*) AS n_games,
    avg(white_score) AS white_score,
    count(*) FILTER (analysed) AS n_analysed,
    avg(len([mark FOR mark IN marks IF contains(mark, '??')])) FILTER (analysed) AS avg_blunders
FROM listed_game LEFT JOIN named USING (game_no)
GROUP BY opening_id, opening_name
