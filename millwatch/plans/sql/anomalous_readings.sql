SELECT c.event_id, c.sensor_id, c.machine_id, c.value, s.nominal_min, s.nominal_max, c.event_ts
FROM clean c LEFT JOIN sensors s ON c.sensor_id = s.sensor_id WHERE c.is_anomaly
