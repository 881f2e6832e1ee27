WITH counted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(played_at))) AS slot
    FROM message
    WHERE epoch_us(received_at) - epoch_us(played_at) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY site, move_index ORDER BY message_id) = 1
        AND contains(text, '%eval')
)
SELECT
    window_start,
    CASE
        WHEN duration < 30 THEN 'UltraBullet' WHEN duration < 180 THEN 'Bullet'
        WHEN duration < 480 THEN 'Blitz' WHEN duration < 1500 THEN 'Rapid' ELSE 'Classic'
    END AS speed,
    count(*) AS n_moves,
    count(*) FILTER (blunder) AS n_blunders,
    avg(blunder::INT) AS blunder_rate
FROM (
    SELECT *, base + 40 * inc AS duration, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start
    FROM counted
)
GROUP BY ALL
