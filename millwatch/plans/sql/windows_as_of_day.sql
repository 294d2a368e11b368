, prefix_clean AS (
    SELECT d.*,
        CASE WHEN d.value IS NULL OR s.nominal_min IS NULL OR s.nominal_max IS NULL THEN false
             WHEN isnan(d.value) THEN true
             ELSE d.value < s.nominal_min OR d.value > s.nominal_max END AS is_anomaly
    FROM (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
              FROM readings WHERE event_id IS NOT NULL AND broker_ts < TIMESTAMP '2026-03-04 00:00:00') WHERE rn = 1) d
    LEFT JOIN sensors s ON d.sensor_id = s.sensor_id
)
SELECT machine_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       avg(value) AS avg_value, max(value) AS max_value,
       CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
FROM (SELECT c.*, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start
      FROM prefix_clean c, (VALUES (0), (1)) AS o(i)
      WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY machine_id, window_start
