SELECT event_id, sensor_id, value, event_ts, is_anomaly FROM clean ORDER BY event_id LIMIT 5
