SELECT
    date_trunc('hour', first_received) AS hour_start,
    count(*) AS n_plies,
    sum(n_messages)::BIGINT AS n_messages,
    count(*) FILTER (n_messages > n_texts) AS n_resent,
    count(*) FILTER (n_texts > 1) AS n_corrected,
    count(*) FILTER (NOT on_time) AS n_never_on_time,
    max(delay) AS max_delay_seconds
FROM (
    SELECT
        make_timestamp(min(epoch_us(received_at))) AS first_received,
        count(*) AS n_messages,
        count(DISTINCT text) AS n_texts,
        min(epoch_us(received_at) - epoch_us(played_at)) / 1e6 AS delay,
        coalesce(delay <= 600, false) AS on_time
    FROM message
    GROUP BY site, move_index
)
GROUP BY ALL
