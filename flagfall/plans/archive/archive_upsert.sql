SELECT site, utcdate, utctime, white, black, result, whiteelo, blackelo, timecontrol, termination,
    moves, archive_month, revision_id
FROM revised_game
