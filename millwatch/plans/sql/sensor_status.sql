SELECT sensor_id, latest_value, latest_is_anomaly, latest_ts FROM state ORDER BY sensor_id LIMIT 30
