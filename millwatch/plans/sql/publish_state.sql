, published AS (
    SELECT * FROM state s
    WHERE EXISTS (SELECT 1 FROM sensors d WHERE d.sensor_id = s.sensor_id)
      AND (s.machine_id IS NULL OR EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = s.machine_id))
      AND (s.site_id IS NULL OR EXISTS (SELECT 1 FROM sites t WHERE t.site_id = s.site_id))
)
SELECT CASE WHEN take THEN s_sensor_id ELSE t_sensor_id END AS sensor_id,
       CASE WHEN take THEN s_machine_id ELSE t_machine_id END AS machine_id,
       CASE WHEN take THEN s_site_id ELSE t_site_id END AS site_id,
       CASE WHEN take THEN s_latest_value ELSE t_latest_value END AS latest_value,
       CASE WHEN take THEN s_latest_unit ELSE t_latest_unit END AS latest_unit,
       CASE WHEN take THEN s_latest_is_anomaly ELSE t_latest_is_anomaly END AS latest_is_anomaly,
       CASE WHEN take THEN s_latest_signal_quality ELSE t_latest_signal_quality END AS latest_signal_quality,
       CASE WHEN take THEN s_latest_battery_pct ELSE t_latest_battery_pct END AS latest_battery_pct,
       CASE WHEN take THEN s_latest_ts ELSE t_latest_ts END AS latest_ts
FROM (
    SELECT t.sensor_id AS t_sensor_id, t.machine_id AS t_machine_id, t.site_id AS t_site_id, t.latest_value AS t_latest_value,
           t.latest_unit AS t_latest_unit, t.latest_is_anomaly AS t_latest_is_anomaly, t.latest_signal_quality AS t_latest_signal_quality,
           t.latest_battery_pct AS t_latest_battery_pct, timezone('UTC', t.latest_ts) AS t_latest_ts,
           s.sensor_id AS s_sensor_id, s.machine_id AS s_machine_id, s.site_id AS s_site_id, s.latest_value AS s_latest_value,
           s.latest_unit AS s_latest_unit, s.latest_is_anomaly AS s_latest_is_anomaly, s.latest_signal_quality AS s_latest_signal_quality,
           s.latest_battery_pct AS s_latest_battery_pct, s.latest_ts AS s_latest_ts,
           s.sensor_id IS NOT NULL AND (t.sensor_id IS NULL OR coalesce(s.latest_ts >= timezone('UTC', t.latest_ts), false)) AS take
    FROM state_snapshot t FULL OUTER JOIN published s ON t.sensor_id = s.sensor_id
)
