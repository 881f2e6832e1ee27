-- The domain's terms as named DuckDB subqueries. Each may build on those above it.

-- One row per archive row, numbered so that repeated rows stay separate games.
game AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS game_no,
        archive_month[1:4]::INT AS year,
        concat_ws('||', site, utcdate, utctime) AS game_key,
        CASE WHEN site NOT IN ('', '?') THEN site END AS known_site,
        CASE WHEN white NOT IN ('', '?') THEN
            translate(white, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS white_player,
        CASE WHEN black NOT IN ('', '?') THEN
            translate(black, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS black_player,
        CASE
            WHEN regexp_full_match(utcdate || 'T' || utctime, '\d{4}\.\d\d\.\d\dT\d\d:\d\d:\d\d')
                AND utcdate NOT LIKE '0000%' AND utctime < '24'
            THEN try_strptime(utcdate || ' ' || utctime, '%Y.%m.%d %H:%M:%S')
        END AS started,
        (CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 0.5 END)::DOUBLE
            AS white_score,
        coalesce(contains(moves, '%eval'), false) AS analysed,
        nullif(regexp_extract(timecontrol, '^ *(\d{1,7}) *\+ *(\d{1,7}) *$', 1), '')::INT AS base,
        nullif(regexp_extract(timecontrol, '^ *(\d{1,7}) *\+ *(\d{1,7}) *$', 2), '')::INT AS inc,
        base + 40 * inc AS duration,
        CASE
            WHEN duration < 30 THEN 'UltraBullet' WHEN duration < 180 THEN 'Bullet'
            WHEN duration < 480 THEN 'Blitz' WHEN duration < 1500 THEN 'Rapid' ELSE 'Classic'
        END AS speed,
        CASE
            WHEN duration < 30 THEN 'Ultra Bullet' WHEN duration < 180 THEN 'Bullet'
            WHEN duration < 500 THEN 'Blitz' WHEN duration < 1500 THEN 'Rapid' ELSE 'Classic'
        END AS blunder_speed,
        CASE
            WHEN whiteelo < 1400 OR blackelo < 1400 THEN 'Beginner'
            WHEN whiteelo < 2000 OR blackelo < 2000 THEN 'Intermediate' ELSE 'Expert'
        END AS game_level,
        len(string_split(moves, '??')) - 1 AS n_double_marks
    FROM games
),

-- Two rows per game, one for each side.
appearance AS (
    SELECT
        *,
        CASE WHEN rating < 1400 THEN 'Beginner' WHEN rating < 2000 THEN 'Intermediate'
            ELSE 'Expert' END AS rating_level
    FROM (
        SELECT *, 'White' AS side, 1 AS sign, whiteelo AS rating, white_player AS player,
            black_player AS opponent, white_score AS score
        FROM game
        UNION ALL
        SELECT *, 'Black', -1, blackelo, black_player, white_player, 1 - white_score
        FROM game
    )
),

-- The pieces of movetext that end in a closing brace, and what each says on its own.
ply_text AS (
    SELECT
        game_no,
        move_index::INT AS move_index,
        text,
        if(move_index % 2 = 0, 'White', 'Black') AS side,
        nullif(regexp_extract(text, '%eval\s+(-?\d+\.?\d*)', 1), '')::DOUBLE AS eval,
        nullif(regexp_extract(text, '%eval\s+#(-?\d+)', 1), '') AS mate,
        regexp_extract(text, '%clk\s+(\d+:\d+:\d+)', 1) AS clock_text,
        string_split(nullif(clock_text, ''), ':')::DOUBLE[] AS hms,
        try_cast(hms[1] * 3600 + hms[2] * 60 + hms[3] AS INT) AS clock,
        regexp_extract(
            text, '^\s*\d+\.+\s*([NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](?:=[NBRQ])?[+#]?)', 1
        ) AS notation,
        regexp_extract(split_part(text, '{', 1), '[?!]+') AS mark,
        contains(mark, '??') AS blunder
    FROM (
        SELECT game_no, unnest(pieces) AS text, generate_subscripts(pieces, 1) - 1 AS move_index
        FROM (SELECT game_no, array_pop_back(string_split(moves, '}')) AS pieces FROM game)
    )
),

-- Plies with their mover's appearance and all that depends on earlier plies.
ply AS (
    SELECT
        * EXCLUDE (moves),
        clock_before - clock AS time_spent,
        time_spent::BIGINT + coalesce(inc, 0) AS think_time,
        100 / (1 + exp(-0.368208::DOUBLE * eval)) AS win,
        100 / (1 + exp(-0.368208::DOUBLE * eval_before)) AS win_before,
        sign * (win_before - win) AS win_drop,
        CASE WHEN win_drop IS NOT NULL THEN
            least(100, greatest(0, 103.1668 * exp(-0.04354 * (win_before - win)) - 3.1669))
        END AS white_view_accuracy,
        CASE WHEN win_drop IS NOT NULL THEN
            least(100, greatest(0, 103.1668 * exp(-0.04354 * win_drop) - 3.1669))
        END AS accuracy,
        CASE WHEN greatest(white_king_moves, black_king_moves) >= 2 THEN 'end'
            WHEN captures >= 5 THEN 'middle' ELSE 'beginning' END AS game_stage
    FROM (
        SELECT
            *,
            lag(eval) OVER so_far AS eval_before,
            lag(clock, 2) OVER so_far AS clock_before,
            lag(blunder) OVER so_far AS follows_blunder,
            sum(contains(notation, 'x')::INT) OVER so_far AS captures,
            sum((notation LIKE 'K%' AND side = 'White')::INT) OVER so_far AS white_king_moves,
            sum((notation LIKE 'K%' AND side = 'Black')::INT) OVER so_far AS black_king_moves,
            count(*) OVER (PARTITION BY game_no) AS n_plies
        FROM ply_text
        WINDOW so_far AS (PARTITION BY game_no ORDER BY move_index)
    )
    JOIN appearance USING (game_no, side)
),

-- The plies that the accuracy reports keep.
reported_ply AS (
    SELECT
        *,
        time_spent::BIGINT AS time_bin,
        CASE rating_level WHEN 'Beginner' THEN '<1400' WHEN 'Intermediate' THEN '1400–1999'
            ELSE '2000+' END AS level_range,
        rating // 200 * 200 AS narrow_band,
        year || 'q' || (archive_month[6:7]::INT + 2) // 3 AS quarter,
        if(year <= 2020, year::VARCHAR, quarter) AS report_period
    FROM ply
    WHERE analysed AND rating IS NOT NULL AND time_spent BETWEEN 0 AND 60
),

-- Games with their move list and the marks of its moves.
listed_game AS (
    SELECT
        *,
        [
            token
            FOR token IN regexp_split_to_array(
                regexp_replace(coalesce(moves, ''), '\{[^}]*\}?', ' ', 'g'), '\s+'
            )
            IF NOT regexp_full_match(token, '|\d+\.+|1-0|0-1|1/2-1/2|\*')
        ] AS tokens,
        [rtrim(token, '?!') FOR token IN tokens] AS move_list,
        [regexp_extract(token, '[?!]*$') FOR token IN tokens] AS marks
    FROM game
),

-- Every message of the live feed, and what it says on its own.
message AS (
    SELECT
        *,
        coalesce(move_text, '') AS text,
        if(move_index % 2 = 0, 'White', 'Black') AS side,
        CASE WHEN username NOT IN ('', '?') THEN
            translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS player,
        nullif(regexp_extract(text, '%eval\s+(-?\d+\.?\d*)', 1), '')::DOUBLE AS eval,
        100 / (1 + exp(-0.368208::DOUBLE * eval)) AS win,
        string_split(nullif(regexp_extract(text, '%clk\s+(\d+:\d+:\d+)', 1), ''), ':')::DOUBLE[]
            AS hms,
        try_cast(hms[1] * 3600 + hms[2] * 60 + hms[3] AS INT) AS clock,
        regexp_extract(
            text, '^\s*\d+\.+\s*([NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](?:=[NBRQ])?[+#]?)', 1
        ) AS notation,
        contains(regexp_extract(split_part(text, '{', 1), '[?!]+'), '??') AS blunder,
        nullif(regexp_extract(timecontrol, '^ *(\d{1,7}) *\+ *(\d{1,7}) *$', 1), '')::INT AS base,
        nullif(regexp_extract(timecontrol, '^ *(\d{1,7}) *\+ *(\d{1,7}) *$', 2), '')::INT AS inc
    FROM live_plies
),

-- The newest message about each ply.
feed_ply AS (
    SELECT *
    FROM message
    QUALIFY row_number() OVER (PARTITION BY site, move_index ORDER BY message_id DESC) = 1
),

-- The archive after each site's most recent revision.
revised_game AS (
    SELECT *, NULL::BIGINT AS revision_id
    FROM games ANTI JOIN game_revisions USING (site)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, revised_at, received_at)
    FROM game_revisions
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY revised_at DESC, revision_id DESC) = 1
        AND change_type = 'upsert'
),

-- The records of the PGN dumps that are usable games.
accepted_record AS (
    WITH line AS (
        SELECT
            *,
            (sum(starts_with(text, '[Event "')::INT) OVER (PARTITION BY dump_id ORDER BY line_no))
                ::INT AS record_no,
            regexp_extract(text, '^\[(\w+) "(.*)"\]$', 1) AS tag,
            regexp_extract(text, '^\[(\w+) "(.*)"\]$', 2) AS tag_value,
            regexp_replace(text, '^\s+|\s+$', '', 'g') AS trimmed
        FROM (
            SELECT dump_id, archive_month, unnest(lines) AS text,
                generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT *, regexp_split_to_array(regexp_replace(pgn, '^\x{FEFF}', ''), '\r?\n')
                    AS lines
                FROM pgn_dumps
            )
        )
    ),
    record AS (
        SELECT
            dump_id,
            record_no,
            min_by(tag_value, line_no) FILTER (tag = 'Site') AS site,
            min_by(tag_value, line_no) FILTER (tag = 'UTCDate') AS utcdate,
            min_by(tag_value, line_no) FILTER (tag = 'UTCTime') AS utctime,
            min_by(tag_value, line_no) FILTER (tag = 'White') AS white,
            min_by(tag_value, line_no) FILTER (tag = 'Black') AS black,
            min_by(tag_value, line_no) FILTER (tag = 'Result') AS result,
            min_by(tag_value, line_no) FILTER (tag = 'WhiteElo') AS whiteelo,
            min_by(tag_value, line_no) FILTER (tag = 'BlackElo') AS blackelo,
            min_by(tag_value, line_no) FILTER (tag = 'TimeControl') AS timecontrol,
            min_by(tag_value, line_no) FILTER (tag = 'Termination') AS termination,
            string_agg(trimmed, ' ' ORDER BY line_no) FILTER (tag = '' AND trimmed <> '') AS moves,
            archive_month
        FROM line
        WHERE record_no > 0
        GROUP BY dump_id, record_no, archive_month
    )
    SELECT * REPLACE (
        nullif(regexp_extract(whiteelo, '^-?\d{1,9}$'), '')::INT AS whiteelo,
        nullif(regexp_extract(blackelo, '^-?\d{1,9}$'), '')::INT AS blackelo
    )
    FROM record
    WHERE site IS NOT NULL AND regexp_matches(moves, '(1-0|0-1|1/2-1/2|\*)$')
)
