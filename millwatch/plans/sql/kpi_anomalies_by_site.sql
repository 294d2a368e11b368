SELECT m.site_id, s.site_name, CAST(sum(w.n_anomalies) AS BIGINT) AS n_anomalies_windowed
FROM windows w LEFT JOIN machines m ON w.machine_id = m.machine_id LEFT JOIN sites s ON m.site_id = s.site_id
GROUP BY m.site_id, s.site_name
