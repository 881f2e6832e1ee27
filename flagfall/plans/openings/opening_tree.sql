WITH node AS (
    SELECT
        move_list[1:depth] AS path,
        count(*) AS n_games,
        count(*) FILTER (result = '1-0') AS n_white_wins,
        count(*) FILTER (result = '1/2-1/2') AS n_draws,
        count(*) FILTER (result = '0-1') AS n_black_wins
    FROM (SELECT move_list, result, unnest(range(len(move_list) + 1)) AS depth FROM listed_game)
    WHERE len(move_list) > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT array_to_string(n.path, ' ') AS line, len(n.path)::INT AS depth, n.path[-1] AS last_move,
    n.n_games, n.n_white_wins, n.n_draws, n.n_black_wins, n.n_games / parent.n_games AS parent_share
FROM node n JOIN node parent ON parent.path = array_pop_back(n.path)
WHERE len(n.path) > 0
