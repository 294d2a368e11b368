SELECT m.machine_type, CAST(sum(w.n_anomalies) AS BIGINT) AS n_anomalies_windowed
FROM windows w LEFT JOIN machines m ON w.machine_id = m.machine_id GROUP BY m.machine_type
