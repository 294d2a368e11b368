SELECT st.sensor_id, st.machine_id, st.latest_value, st.latest_is_anomaly, st.latest_battery_pct, st.latest_ts,
       se.measure_type, se.nominal_min, se.nominal_max, se.manufacturer, m.machine_type, si.site_name
FROM state st LEFT JOIN sensors se ON st.sensor_id = se.sensor_id
LEFT JOIN machines m ON st.machine_id = m.machine_id LEFT JOIN sites si ON m.site_id = si.site_id
