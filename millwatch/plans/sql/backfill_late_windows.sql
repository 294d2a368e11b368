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
),
live AS (
    SELECT machine_id, window_start, avg(value) AS avg_value, max(value) AS max_value,
           CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
    FROM in_windows JOIN marks ON epoch_us(broker_ts) // 30000000 = batch WHERE coalesce(window_end > watermark, true) GROUP BY ALL
),
missed AS (
    SELECT DISTINCT machine_id, window_start
    FROM in_windows JOIN marks ON epoch_us(broker_ts) // 30000000 = batch WHERE window_end <= watermark
)
SELECT w.machine_id, w.window_start, w.window_end, l.avg_value AS old_avg_value, l.max_value AS old_max_value, l.n_readings AS old_n_readings,
       l.n_anomalies AS old_n_anomalies, w.avg_value, w.max_value, w.n_readings, w.n_anomalies
FROM windows w JOIN missed USING (machine_id, window_start) LEFT JOIN live l USING (machine_id, window_start)
