SELECT site_id, CAST(count(*) FILTER (WHERE latest_battery_pct < 30) AS BIGINT) AS n_low_battery FROM state GROUP BY site_id
