SELECT c.site_id, s.time_zone,
       CAST(timezone(s.time_zone, timezone('UTC', c.event_ts)) AS DATE) AS local_date,
       CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE c.is_anomaly) AS BIGINT) AS n_anomalies,
       count(*) FILTER (WHERE c.is_anomaly) / count(*)::DOUBLE AS anomaly_rate
FROM clean c LEFT JOIN sites s ON c.site_id = s.site_id
GROUP BY c.site_id, s.time_zone, CAST(timezone(s.time_zone, timezone('UTC', c.event_ts)) AS DATE)
