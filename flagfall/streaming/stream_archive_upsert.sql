SELECT site, archive_month, whiteelo, blackelo, termination,
    coalesce(contains(moves, '%eval'), false) AS analysed, revision_id
FROM revised_game
