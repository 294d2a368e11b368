SELECT st.machine_id, m.machine_type, si.site_name, st.n_sensors, st.n_anomalous, st.min_battery_pct, st.last_ts
FROM (SELECT machine_id, CAST(count(*) AS BIGINT) AS n_sensors, CAST(count(*) FILTER (WHERE latest_is_anomaly) AS BIGINT) AS n_anomalous,
             min(latest_battery_pct) AS min_battery_pct, max(latest_ts) AS last_ts
      FROM state WHERE machine_id IS NOT NULL GROUP BY machine_id) st
LEFT JOIN machines m ON st.machine_id = m.machine_id LEFT JOIN sites si ON m.site_id = si.site_id
