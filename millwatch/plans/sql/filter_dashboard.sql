, filters(filter_name, by_site, by_machine, by_sensor, by_state) AS (
    VALUES ('site', true, false, false, false), ('machine', false, true, false, false), ('sensor', false, false, true, false),
           ('state', false, false, false, true), ('all', true, true, true, true)
),
sites_left AS (
    SELECT filter_name, site_id FROM filters, sites WHERE NOT by_site OR time_zone = 'Europe/Paris'
),
machines_left AS (
    SELECT filter_name, machine_id FROM filters, machines
    WHERE (NOT by_site OR site_id IN (SELECT site_id FROM sites WHERE time_zone = 'Europe/Paris'))
      AND (NOT by_machine OR criticality = 'high')
),
states_left AS (
    SELECT filter_name, state.* FROM filters, state
    WHERE (NOT (by_site OR by_machine) OR (filter_name, machine_id) IN (SELECT (filter_name, machine_id) FROM machines_left))
      AND (NOT by_sensor OR sensor_id IN (SELECT sensor_id FROM sensors WHERE manufacturer = 'Kestrel Metrology'))
      AND (NOT by_state OR latest_is_anomaly)
),
sensors_left AS (
    SELECT filter_name, sensor_id FROM filters, sensors
    WHERE (NOT by_sensor OR manufacturer = 'Kestrel Metrology')
      AND (NOT (by_site OR by_machine OR by_state) OR (filter_name, sensor_id) IN (SELECT (filter_name, sensor_id) FROM states_left))
),
windows_left AS (
    SELECT filter_name, windows.* FROM filters, windows
    WHERE NOT (by_site OR by_machine) OR (filter_name, machine_id) IN (SELECT (filter_name, machine_id) FROM machines_left)
)
SELECT filter_name,
       (SELECT count(*) FROM sites_left t WHERE t.filter_name = f.filter_name) AS n_sites,
       (SELECT count(*) FROM machines_left t WHERE t.filter_name = f.filter_name) AS n_machines,
       (SELECT count(*) FROM sensors_left t WHERE t.filter_name = f.filter_name) AS n_sensors,
       (SELECT count(*) FROM windows_left t WHERE t.filter_name = f.filter_name) AS n_windows,
       (SELECT count(*) FROM states_left t WHERE t.filter_name = f.filter_name) AS n_states,
       (SELECT CAST(coalesce(sum(n_anomalies), 0) AS BIGINT) FROM windows_left t WHERE t.filter_name = f.filter_name) AS n_anomalies_windowed,
       (SELECT avg(avg_value) FROM windows_left t WHERE t.filter_name = f.filter_name) AS mean_of_window_means,
       (SELECT count(*) FROM states_left t WHERE t.filter_name = f.filter_name AND latest_battery_pct < 30) AS n_low_battery,
       (SELECT count(*) FROM states_left t WHERE t.filter_name = f.filter_name AND latest_is_anomaly) AS n_anomalous_sensors
FROM filters f
