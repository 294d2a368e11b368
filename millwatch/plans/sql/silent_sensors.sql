SELECT sensor_id, measure_type, manufacturer, installed_on FROM sensors s
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.sensor_id = s.sensor_id)
