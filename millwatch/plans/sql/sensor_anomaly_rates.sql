SELECT c.sensor_id, s.measure_type, c.n_readings, c.n_with_value, c.n_anomalies, c.n_anomalies / c.n_readings::DOUBLE AS anomaly_rate
FROM (SELECT sensor_id, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(value) AS BIGINT) AS n_with_value,
             CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
      FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id) c
LEFT JOIN sensors s ON c.sensor_id = s.sensor_id
