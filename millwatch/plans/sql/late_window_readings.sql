, batches AS (
    SELECT epoch_us(broker_ts) // 30000000 AS batch, max(event_ts) AS newest FROM clean WHERE event_ts IS NOT NULL GROUP BY 1
),
marks AS (
    SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
    FROM batches
),
in_windows AS (
    SELECT c.*, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start, date_trunc('minute', event_ts) + (2 - i) * INTERVAL 1 MINUTE AS window_end
    FROM clean c, (VALUES (0), (1)) AS o(i) WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, window_start, window_end, machine_id, sensor_id, event_ts, broker_ts, value, is_anomaly, watermark
FROM in_windows JOIN marks ON epoch_us(broker_ts) // 30000000 = batch WHERE window_end <= watermark
