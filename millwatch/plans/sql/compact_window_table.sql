SELECT machine_id, window_start, window_end, avg_value, max_value,
       CAST(n_readings AS BIGINT) AS n_readings, CAST(n_anomalies AS BIGINT) AS n_anomalies
FROM (SELECT DISTINCT machine_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
             avg_value, max_value, n_readings, n_anomalies FROM window_snapshot) t
WHERE NOT EXISTS (SELECT 1 FROM windows w WHERE w.machine_id = t.machine_id AND w.window_start = t.window_start)
UNION ALL
SELECT * FROM windows
