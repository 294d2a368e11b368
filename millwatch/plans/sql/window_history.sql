, waves AS (SELECT DISTINCT CAST(broker_ts AS DATE) AS wave_date FROM readings),
wave_clean AS (
    SELECT d.*,
        CASE WHEN d.value IS NULL OR s.nominal_min IS NULL OR s.nominal_max IS NULL THEN false
             WHEN isnan(d.value) THEN true
             ELSE d.value < s.nominal_min OR d.value > s.nominal_max END AS is_anomaly
    FROM (SELECT * EXCLUDE (rn) FROM (
              SELECT r.*, w.wave_date,
                     row_number() OVER (PARTITION BY w.wave_date, r.event_id ORDER BY r.broker_ts, r.kafka_partition, r.kafka_offset) AS rn
              FROM readings r JOIN waves w ON CAST(r.broker_ts AS DATE) <= w.wave_date
              WHERE r.event_id IS NOT NULL) WHERE rn = 1) d
    LEFT JOIN sensors s ON d.sensor_id = s.sensor_id
),
wave_tables AS (
    SELECT wave_date, machine_id, window_start, avg(value) AS avg_value, max(value) AS max_value,
           count(*) AS n_readings, count(*) FILTER (WHERE is_anomaly) AS n_anomalies
    FROM (SELECT c.*, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start
          FROM wave_clean c, (VALUES (0), (1)) AS o(i) WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL)
    GROUP BY wave_date, machine_id, window_start
),
wave_order AS (SELECT wave_date, lag(wave_date) OVER (ORDER BY wave_date) AS prev_date FROM waves),
changes AS (
    SELECT o.wave_date,
           CAST(count(*) FILTER (WHERE p.machine_id IS NULL) AS BIGINT) AS n_inserted,
           CAST(count(*) FILTER (WHERE p.machine_id IS NOT NULL AND (NOT (coalesce(abs(t.avg_value - p.avg_value) <= 1e-9, false)
                     OR (t.avg_value IS NULL AND p.avg_value IS NULL) OR (isnan(t.avg_value) AND isnan(p.avg_value)))
                OR t.max_value IS DISTINCT FROM p.max_value OR t.n_readings <> p.n_readings OR t.n_anomalies <> p.n_anomalies)) AS BIGINT) AS n_updated
    FROM wave_order o JOIN wave_tables t ON t.wave_date = o.wave_date
    LEFT JOIN wave_tables p ON p.wave_date = o.prev_date AND p.machine_id = t.machine_id AND p.window_start = t.window_start
    GROUP BY o.wave_date
)
SELECT CAST(row_number() OVER (ORDER BY wave_date) AS BIGINT) AS version, wave_date, 'MERGE' AS operation, n_inserted, n_updated
FROM changes WHERE n_inserted + n_updated > 0
