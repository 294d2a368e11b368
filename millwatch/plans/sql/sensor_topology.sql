SELECT sensor_id, machine_id, site_id, CAST(count(*) AS BIGINT) AS n_readings, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id, machine_id, site_id
