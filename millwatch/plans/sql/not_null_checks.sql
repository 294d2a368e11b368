, window_keys AS (
    SELECT DISTINCT machine_id, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start
    FROM clean, (VALUES (0), (1)) AS o(i) WHERE event_ts IS NOT NULL
),
state_keys AS (SELECT DISTINCT sensor_id FROM clean WHERE event_ts IS NOT NULL)
SELECT 'sites.site_id' AS "check", count(*) AS n_rows, count(*) - count(site_id) AS n_null FROM sites
UNION ALL SELECT 'machines.machine_id', count(*), count(*) - count(machine_id) FROM machines
UNION ALL SELECT 'sensors.sensor_id', count(*), count(*) - count(sensor_id) FROM sensors
UNION ALL SELECT 'sensors.measure_type', count(*), count(*) - count(measure_type) FROM sensors
UNION ALL SELECT 'machine_windows.machine_id', count(*), count(*) - count(machine_id) FROM window_keys
UNION ALL SELECT 'machine_windows.window_start', count(*), count(*) - count(window_start) FROM window_keys
UNION ALL SELECT 'machine_windows.window_end', count(*), count(*) - count(window_start) FROM window_keys
UNION ALL SELECT 'sensor_state.sensor_id', count(*), count(*) - count(sensor_id) FROM state_keys
