SELECT site_id, measure_type, date_trunc('hour', event_ts) AS hour_start, CAST(count(*) AS BIGINT) AS n_readings,
       avg(value) AS mean_value, max(value) AS max_value, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
FROM clean WHERE event_ts IS NOT NULL GROUP BY site_id, measure_type, date_trunc('hour', event_ts)
