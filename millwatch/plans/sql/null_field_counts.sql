SELECT field, CAST(n_null AS BIGINT) AS n_null, CAST(n_rows AS BIGINT) AS n_rows FROM (
    SELECT count(*) AS n_rows,
        count(*) FILTER (WHERE event_id IS NULL) AS event_id, count(*) FILTER (WHERE sensor_id IS NULL) AS sensor_id,
        count(*) FILTER (WHERE machine_id IS NULL) AS machine_id, count(*) FILTER (WHERE site_id IS NULL) AS site_id,
        count(*) FILTER (WHERE measure_type IS NULL) AS measure_type, count(*) FILTER (WHERE value IS NULL) AS value,
        count(*) FILTER (WHERE unit IS NULL) AS unit, count(*) FILTER (WHERE signal_quality IS NULL) AS signal_quality,
        count(*) FILTER (WHERE battery_pct IS NULL) AS battery_pct, count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp"
    FROM readings_p WHERE is_object
) UNPIVOT (n_null FOR field IN (event_id, sensor_id, machine_id, site_id, measure_type, value, unit, signal_quality, battery_pct, "timestamp"))
