, window_waves AS (
    SELECT DISTINCT machine_id, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start, CAST(broker_ts AS DATE) AS wave_date
    FROM clean, (VALUES (0), (1)) AS o(i) WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL
),
window_rows AS (
    SELECT wave_date, machine_id IN (SELECT machine_id FROM machines) AS known,
           (machine_id, window_start) IN (SELECT (machine_id, timezone('UTC', window_start)) FROM window_snapshot)
           OR row_number() OVER (PARTITION BY machine_id, window_start ORDER BY wave_date) > 1 AS present
    FROM window_waves
),
state_waves AS (
    SELECT * FROM (
        SELECT sensor_id, machine_id, site_id, event_ts, CAST(broker_ts AS DATE) AS wave_date,
               row_number() OVER (PARTITION BY sensor_id, CAST(broker_ts AS DATE) ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM clean WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
    ) WHERE rn = 1
),
state_checked AS (
    SELECT *, sensor_id IN (SELECT sensor_id FROM sensors)
              AND (machine_id IS NULL OR machine_id IN (SELECT machine_id FROM machines))
              AND (site_id IS NULL OR site_id IN (SELECT site_id FROM sites)) AS known
    FROM state_waves
),
state_rows AS (
    SELECT w.wave_date, w.known, s.sensor_id IS NOT NULL AS found, timezone('UTC', s.latest_ts) AS found_ts, w.event_ts,
           max(CASE WHEN known THEN event_ts END) OVER (PARTITION BY w.sensor_id ORDER BY wave_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sent_ts
    FROM state_checked w LEFT JOIN state_snapshot s ON w.sensor_id = s.sensor_id
),
state_ops AS (
    SELECT wave_date, known, NOT found AND sent_ts IS NULL AS inserted,
           CASE WHEN found THEN found_ts IS NOT NULL AND event_ts >= greatest(found_ts, coalesce(sent_ts, found_ts))
                ELSE coalesce(event_ts >= sent_ts, false) END AS updated
    FROM state_rows
),
counts AS (
    SELECT 'machine_windows' AS serving_table, wave_date, count(*) FILTER (WHERE known AND NOT present) AS n_inserted,
           count(*) FILTER (WHERE known AND present) AS n_updated, count(*) FILTER (WHERE NOT known) AS n_held_back
    FROM window_rows GROUP BY wave_date
    UNION ALL
    SELECT 'sensor_state', wave_date, count(*) FILTER (WHERE known AND inserted), count(*) FILTER (WHERE known AND updated), count(*) FILTER (WHERE NOT known)
    FROM state_ops GROUP BY wave_date
)
SELECT serving_table, row_number() OVER (PARTITION BY serving_table ORDER BY wave_date) AS version, wave_date, n_inserted, n_updated, n_held_back
FROM counts
