SELECT sha256(game_key) AS game_id, move_index, side AS player, rating AS player_elo,
    eval * 100 AS centipawns, win_before AS win_percent_before, win AS win_percent,
    white_view_accuracy AS accuracy, time_spent, timecontrol AS "TimeControl"
FROM ply
WHERE analysed
