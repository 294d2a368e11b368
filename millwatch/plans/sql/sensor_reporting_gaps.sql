SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes FROM (
    SELECT sensor_id, lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end
    FROM (SELECT DISTINCT sensor_id, event_ts FROM clean WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL)
) WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 10 MINUTE
