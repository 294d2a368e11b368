-- Shared layers of the telemetry pipeline over the raw tables, for checking the Spark jobs.
-- decoded: one row per broker record with the ten message fields typed by JSON kind.
decoded_raw AS (
    SELECT kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, payload,
           coalesce(payload <> '' AND try(json_type(payload)) = 'OBJECT', false) AS is_object
    FROM sensor_messages
),
decoded AS (
    SELECT kafka_partition, kafka_offset, broker_ts, payload, is_object,
        CASE WHEN is_object AND json_type(payload, '$.event_id') IN ('VARCHAR') THEN json_extract_string(payload, '$.event_id')
             WHEN is_object AND json_type(payload, '$.event_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.event_id')::VARCHAR END AS event_id,
        CASE WHEN is_object AND json_type(payload, '$.sensor_id') IN ('VARCHAR') THEN json_extract_string(payload, '$.sensor_id')
             WHEN is_object AND json_type(payload, '$.sensor_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.sensor_id')::VARCHAR END AS sensor_id,
        CASE WHEN is_object AND json_type(payload, '$.machine_id') IN ('VARCHAR') THEN json_extract_string(payload, '$.machine_id')
             WHEN is_object AND json_type(payload, '$.machine_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.machine_id')::VARCHAR END AS machine_id,
        CASE WHEN is_object AND json_type(payload, '$.site_id') IN ('VARCHAR') THEN json_extract_string(payload, '$.site_id')
             WHEN is_object AND json_type(payload, '$.site_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.site_id')::VARCHAR END AS site_id,
        CASE WHEN is_object AND json_type(payload, '$.measure_type') IN ('VARCHAR') THEN json_extract_string(payload, '$.measure_type')
             WHEN is_object AND json_type(payload, '$.measure_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.measure_type')::VARCHAR END AS measure_type,
        CASE WHEN is_object AND json_type(payload, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.value')::DOUBLE END AS value,
        CASE WHEN is_object AND json_type(payload, '$.unit') IN ('VARCHAR') THEN json_extract_string(payload, '$.unit')
             WHEN is_object AND json_type(payload, '$.unit') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.unit')::VARCHAR END AS unit,
        CASE WHEN is_object AND json_type(payload, '$.signal_quality') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.signal_quality')::DOUBLE END AS signal_quality,
        CASE WHEN is_object AND json_type(payload, '$.battery_pct') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.battery_pct')::VARCHAR AS INTEGER) END AS battery_pct,
        CASE WHEN is_object AND json_type(payload, '$.timestamp') IN ('VARCHAR') THEN json_extract_string(payload, '$.timestamp')
             WHEN is_object AND json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.timestamp')::VARCHAR END AS "timestamp"
    FROM decoded_raw
),
readings_all AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
             THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) END AS event_ts
    FROM decoded
),
readings_p AS (
    SELECT event_id, sensor_id, machine_id, site_id, measure_type, value, unit, signal_quality, battery_pct, "timestamp",
           event_ts, CAST(event_ts AS DATE) AS event_date, kafka_partition, kafka_offset, broker_ts, payload, is_object
    FROM readings_all
),
readings AS (
    SELECT event_id, sensor_id, machine_id, site_id, measure_type, value, unit, signal_quality, battery_pct, "timestamp",
           event_ts, event_date, kafka_partition, kafka_offset, broker_ts
    FROM readings_p
),
-- clean: first delivered copy per event id, flagged against the sensor's nominal range.
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
        FROM readings WHERE event_id IS NOT NULL
    ) WHERE rn = 1
),
clean AS (
    SELECT d.*,
        CASE WHEN d.value IS NULL OR s.nominal_min IS NULL OR s.nominal_max IS NULL THEN false
             WHEN isnan(d.value) THEN true
             ELSE d.value < s.nominal_min OR d.value > s.nominal_max END AS is_anomaly
    FROM deduped d LEFT JOIN sensors s ON d.sensor_id = s.sensor_id
),
-- windows: 2-minute windows sliding by 1 minute per machine.
windows AS (
    SELECT machine_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
           avg(value) AS avg_value, max(value) AS max_value,
           CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_anomalies
    FROM (SELECT c.*, date_trunc('minute', event_ts) - i * INTERVAL 1 MINUTE AS window_start
          FROM clean c, (VALUES (0), (1)) AS o(i)
          WHERE machine_id IS NOT NULL AND event_ts IS NOT NULL)
    GROUP BY machine_id, window_start
),
-- state: newest reading per sensor, ties to the greatest event id.
state AS (
    SELECT sensor_id, machine_id, site_id, value AS latest_value, unit AS latest_unit, is_anomaly AS latest_is_anomaly,
           signal_quality AS latest_signal_quality, battery_pct AS latest_battery_pct, event_ts AS latest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, event_id DESC) AS rn
          FROM clean WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL)
    WHERE rn = 1
)
