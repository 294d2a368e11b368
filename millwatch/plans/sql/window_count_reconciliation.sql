SELECT c.machine_id, c.n_clean, CAST(coalesce(w.slots, 0) AS BIGINT) AS n_window_slots, coalesce(w.slots, 0) = 2 * c.n_clean AS ok
FROM (SELECT machine_id, CAST(count(*) AS BIGINT) AS n_clean FROM clean WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY machine_id) c
LEFT JOIN (SELECT machine_id, sum(n_readings) AS slots FROM windows GROUP BY machine_id) w ON c.machine_id = w.machine_id
