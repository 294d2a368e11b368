SELECT 'sites.site_id' AS "check", site_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM sites GROUP BY site_id HAVING count(*) > 1
UNION ALL SELECT 'machines.machine_id', machine_id, count(*) FROM machines GROUP BY machine_id HAVING count(*) > 1
UNION ALL SELECT 'sensors.sensor_id', sensor_id, count(*) FROM sensors GROUP BY sensor_id HAVING count(*) > 1
UNION ALL SELECT 'state_snapshot.sensor_id', sensor_id, count(*) FROM state_snapshot GROUP BY sensor_id HAVING count(*) > 1
UNION ALL SELECT 'window_snapshot (machine_id, window_start)',
       coalesce(machine_id, '') || '|' || coalesce(strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S'), ''), count(*)
       FROM window_snapshot GROUP BY machine_id, window_start HAVING count(*) > 1
UNION ALL SELECT 'sensor_revisions.(batch_no, sensor_id)', CAST(batch_no AS VARCHAR) || '|' || coalesce(sensor_id, ''), count(*)
       FROM sensor_revisions GROUP BY batch_no, sensor_id HAVING count(*) > 1
