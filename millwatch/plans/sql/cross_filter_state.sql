SELECT sensor_id, machine_id, site_id, latest_value, latest_is_anomaly, latest_ts FROM state
WHERE sensor_id IN (SELECT sensor_id FROM sensors WHERE manufacturer = 'Kestrel Metrology')
