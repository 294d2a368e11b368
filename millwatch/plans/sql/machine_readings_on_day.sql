SELECT event_id, sensor_id, machine_id, site_id, measure_type, value, unit, event_ts, event_date, is_anomaly
FROM clean WHERE machine_id = 'm-0000001' AND event_date = DATE '2026-03-03'
