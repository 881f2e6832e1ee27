SELECT site, side, move_index, clock AS clock_seconds,
    make_timestamp(epoch_us(played_at)) AS played_at, player
FROM message
WHERE clock < base / 10
QUALIFY row_number() OVER (PARTITION BY site, side ORDER BY move_index, message_id) = 1
