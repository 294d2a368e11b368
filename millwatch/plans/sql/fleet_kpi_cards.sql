SELECT (SELECT CAST(coalesce(sum(n_anomalies), 0) AS BIGINT) FROM windows) AS n_anomalies_windowed,
       (SELECT avg(avg_value) FROM windows) AS mean_of_window_means,
       (SELECT CAST(count(*) FILTER (WHERE latest_battery_pct < 30) AS BIGINT) FROM state) AS n_low_battery,
       (SELECT CAST(count(*) FILTER (WHERE latest_is_anomaly) AS BIGINT) FROM state) AS n_anomalous_sensors
