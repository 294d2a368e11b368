-- Final row count of each pipeline table when nothing is late: the batch layers' counts.
SELECT 'readings' AS layer, CAST(count(*) AS BIGINT) AS n_rows FROM readings
UNION ALL SELECT 'clean_readings', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'machine_windows', CAST(count(*) AS BIGINT) FROM windows
UNION ALL SELECT 'sensor_state', CAST(count(*) AS BIGINT) FROM state
