SELECT 'readings' AS layer, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS n_keys FROM readings
UNION ALL SELECT 'clean_readings', count(*), count(DISTINCT event_id) FROM clean
UNION ALL SELECT 'anomalies', count(*), count(DISTINCT event_id) FROM clean WHERE is_anomaly
UNION ALL SELECT 'machine_windows', count(*), count(DISTINCT (machine_id, window_start)) FROM windows
UNION ALL SELECT 'sensor_state', count(*), count(DISTINCT sensor_id) FROM state
