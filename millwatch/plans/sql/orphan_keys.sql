SELECT 'machine_windows.machine_id' AS relation, machine_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM windows
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines WHERE machine_id IS NOT NULL) GROUP BY machine_id
UNION ALL
SELECT 'sensor_state.sensor_id', sensor_id, count(*) FROM state
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL) GROUP BY sensor_id
UNION ALL
SELECT 'sensor_state.machine_id', machine_id, count(*) FROM state
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines WHERE machine_id IS NOT NULL) GROUP BY machine_id
UNION ALL
SELECT 'sensor_state.site_id', site_id, count(*) FROM state
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL) GROUP BY site_id
UNION ALL
SELECT 'machines.site_id', site_id, count(*) FROM machines
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL) GROUP BY site_id
