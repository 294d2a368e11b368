SELECT sensor_id, machine_id, site_id, latest_battery_pct, latest_ts FROM state WHERE latest_battery_pct < 30
