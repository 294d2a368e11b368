, levels AS (
    SELECT machine_id, measure_type, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start, sensor_id, avg(value) AS level
    FROM clean, (VALUES (0), (1)) AS o(i)
    WHERE machine_id IS NOT NULL AND measure_type IS NOT NULL AND sensor_id IS NOT NULL AND event_ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
),
pairs AS (
    SELECT machine_id, measure_type, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
           count(*) AS n_windows, avg(a.level - b.level) AS mean_offset, max(abs(a.level - b.level)) AS max_offset
    FROM levels a JOIN levels b USING (machine_id, measure_type, window_start) WHERE a.sensor_id < b.sensor_id GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN abs(mean_offset) <= 1e-9 THEN 0 ELSE mean_offset END AS mean_offset, CASE WHEN max_offset <= 1e-9 THEN 0 ELSE max_offset END AS max_offset)
FROM pairs
