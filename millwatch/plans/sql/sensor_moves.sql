, spans AS (
    SELECT sensor_id, machine_id, CAST(count(*) AS BIGINT) AS n_readings, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM clean WHERE sensor_id IS NOT NULL AND machine_id IS NOT NULL GROUP BY sensor_id, machine_id
)
SELECT sensor_id, machine_id, n_machines, n_readings, first_ts, last_ts
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY sensor_id) AS BIGINT) AS n_machines FROM spans)
WHERE n_machines > 1
