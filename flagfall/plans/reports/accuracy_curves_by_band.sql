SELECT narrow_band AS elo_band, format('Elo {}-{}', narrow_band, narrow_band + 199) AS label,
    time_bin, avg(white_view_accuracy) AS avg_accuracy
FROM reported_ply
WHERE narrow_band IN (800, 1000, 1400, 1800, 2200)
GROUP BY ALL
