SELECT site_id, event_date, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*)::DOUBLE AS anomaly_rate
FROM clean GROUP BY site_id, event_date
