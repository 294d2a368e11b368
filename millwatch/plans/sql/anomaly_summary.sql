SELECT CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_anomaly) / count(*)::DOUBLE END AS anomaly_rate
FROM clean
