, remaining AS (
    SELECT r.event_id, r.machine_id, r.event_ts, r.value,
           CASE WHEN r.value IS NULL OR s.nominal_min IS NULL OR s.nominal_max IS NULL THEN false
                WHEN isnan(r.value) THEN true
                ELSE r.value < s.nominal_min OR r.value > s.nominal_max END AS is_anomaly
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
          FROM readings WHERE event_id IS NOT NULL AND NOT (broker_ts >= '2026-03-05 12:00:00' AND broker_ts < '2026-03-05 18:00:00')) r
    LEFT JOIN sensors s ON r.sensor_id = s.sensor_id WHERE r.rn = 1
),
placed AS (
    SELECT source, machine_id, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start, event_id, value, is_anomaly
    FROM (SELECT 'before' AS source, event_id, machine_id, event_ts, value, is_anomaly FROM clean
          UNION ALL SELECT 'after', event_id, machine_id, event_ts, value, is_anomaly FROM remaining), (VALUES (0), (1)) AS o(i)
    WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL
),
differing AS (
    SELECT DISTINCT machine_id, window_start
    FROM (SELECT machine_id, window_start FROM placed GROUP BY machine_id, window_start, event_id, value, is_anomaly HAVING count(*) = 1)
)
SELECT machine_id, window_start,
       CASE WHEN count(*) FILTER (source = 'after') = 0 THEN 'removed' WHEN count(*) FILTER (source = 'before') = 0 THEN 'added' ELSE 'changed' END AS change,
       avg(value) FILTER (source = 'after') AS avg_value, max(value) FILTER (source = 'after') AS max_value,
       nullif(count(*) FILTER (source = 'after'), 0) AS n_readings,
       CASE WHEN count(*) FILTER (source = 'after') > 0 THEN count(*) FILTER (source = 'after' AND is_anomaly) END AS n_anomalies
FROM placed SEMI JOIN differing USING (machine_id, window_start)
GROUP BY machine_id, window_start
