SELECT sensor_id, machine_id, latest_ts, (epoch_us((SELECT max(latest_ts) FROM state)) - epoch_us(latest_ts)) / 3.6e9 AS hours_silent
FROM state WHERE latest_ts < (SELECT max(latest_ts) FROM state) - INTERVAL 6 HOUR
