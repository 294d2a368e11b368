SELECT machine_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       avg(value) AS avg_value, max(value) AS max_value,
       CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies,
       measure_type
FROM (SELECT c.*, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start
      FROM clean c, (VALUES (0), (1)) AS o(i)
      WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY machine_id, measure_type, window_start
