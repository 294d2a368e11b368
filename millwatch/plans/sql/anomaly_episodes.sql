, ordered AS (
    SELECT *, count(*) FILTER (WHERE NOT is_anomaly) OVER w AS run, lead(event_id) OVER w IS NULL AS is_last
    FROM clean WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, first(event_id ORDER BY event_ts, event_id) AS first_event_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value, bool_or(is_last) AS is_open
FROM ordered WHERE is_anomaly GROUP BY sensor_id, run
