SELECT f.sensor_id, f.battery_pct AS first_battery_pct, l.battery_pct AS last_battery_pct, f.battery_pct - l.battery_pct AS drop_pct,
       (epoch_us(l.event_ts) - epoch_us(f.event_ts)) / 3.6e9 AS hours
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, event_id DESC) AS rn FROM clean
                     WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND battery_pct IS NOT NULL) WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, event_id DESC) AS rn FROM clean
                     WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND battery_pct IS NOT NULL) WHERE rn = 1) l
ON f.sensor_id = l.sensor_id
