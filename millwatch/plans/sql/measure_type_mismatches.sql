SELECT c.event_id, c.sensor_id, c.measure_type AS message_measure_type, s.measure_type AS sensor_measure_type, c.value, c.is_anomaly
FROM clean c JOIN sensors s ON c.sensor_id = s.sensor_id
WHERE c.measure_type IS NOT NULL AND s.measure_type IS NOT NULL AND c.measure_type <> s.measure_type
