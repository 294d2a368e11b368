SELECT CAST(row_number() OVER (ORDER BY t.n_anomalies DESC, t.machine_id) AS INTEGER) AS rank, t.machine_id, m.machine_type,
       t.n_readings, t.n_anomalies, t.n_anomalies / t.n_readings::DOUBLE AS anomaly_rate
FROM (SELECT machine_id, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
      FROM clean WHERE machine_id IS NOT NULL GROUP BY machine_id ORDER BY n_anomalies DESC, machine_id LIMIT 10) t
LEFT JOIN machines m ON t.machine_id = m.machine_id
