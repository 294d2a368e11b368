SELECT sensor_id, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies,
       count(*) / (SELECT count(*) FROM clean)::DOUBLE AS share
FROM clean GROUP BY sensor_id
