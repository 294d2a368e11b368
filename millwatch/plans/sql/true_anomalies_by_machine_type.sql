SELECT t.machine_type, t.n_anomalies_true, CAST(coalesce(w.n, 0) AS BIGINT) AS n_anomalies_windowed
FROM (SELECT m.machine_type, CAST(count(*) FILTER (WHERE c.is_anomaly) AS BIGINT) AS n_anomalies_true
      FROM clean c LEFT JOIN machines m ON c.machine_id = m.machine_id
      WHERE c.machine_id IS NOT NULL AND c.event_ts IS NOT NULL GROUP BY m.machine_type) t
LEFT JOIN (SELECT m.machine_type, sum(w.n_anomalies) AS n FROM windows w LEFT JOIN machines m ON w.machine_id = m.machine_id
           GROUP BY m.machine_type) w ON t.machine_type IS NOT DISTINCT FROM w.machine_type
