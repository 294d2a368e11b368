SELECT site_id, CAST(count(*) AS BIGINT) AS n_sensors, CAST(count(*) FILTER (WHERE latest_is_anomaly) AS BIGINT) AS n_anomalous_sensors
FROM state GROUP BY site_id
