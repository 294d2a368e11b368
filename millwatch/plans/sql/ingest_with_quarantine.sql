, rejected AS (
SELECT kafka_partition, kafka_offset, broker_ts, payload,
       CASE WHEN NOT is_object THEN 'not_json' WHEN missing IS NOT NULL THEN 'missing_field' ELSE 'bad_timestamp' END AS reason,
       CASE WHEN is_object THEN missing END AS field
FROM (
    SELECT *, CASE WHEN event_id IS NULL THEN 'event_id' WHEN sensor_id IS NULL THEN 'sensor_id'
                   WHEN machine_id IS NULL THEN 'machine_id' WHEN site_id IS NULL THEN 'site_id'
                   WHEN measure_type IS NULL THEN 'measure_type' WHEN value IS NULL THEN 'value'
                   WHEN unit IS NULL THEN 'unit' WHEN signal_quality IS NULL THEN 'signal_quality'
                   WHEN battery_pct IS NULL THEN 'battery_pct' WHEN "timestamp" IS NULL THEN 'timestamp' END AS missing
    FROM readings_p
)
WHERE NOT is_object OR missing IS NOT NULL OR (event_ts IS NULL AND "timestamp" IS NOT NULL)
),
stored AS (
    SELECT CAST(r.broker_ts AS DATE) AS wave_date, q.reason
    FROM readings r LEFT JOIN rejected q USING (kafka_partition, kafka_offset)
)
SELECT wave_date, count(*) AS n_messages, count(*) - count(reason) AS n_readings, count(reason) AS n_quarantined,
       count(*) FILTER (WHERE reason = 'not_json') AS n_not_json, count(*) FILTER (WHERE reason = 'missing_field') AS n_missing_field,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS n_bad_timestamp
FROM stored GROUP BY wave_date
