SELECT event_id, CAST(count(*) AS BIGINT) AS n_copies,
       CAST(count(DISTINCT (sensor_id, machine_id, site_id, measure_type, CASE WHEN isnan(value) THEN 'NaN' ELSE CAST(value AS VARCHAR) END,
                            unit, CASE WHEN isnan(signal_quality) THEN 'NaN' ELSE CAST(signal_quality AS VARCHAR) END,
                            battery_pct, "timestamp")) AS BIGINT) AS n_versions,
       arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS kept_partition,
       arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS kept_offset,
       arg_min(value, (broker_ts, kafka_partition, kafka_offset)) AS kept_value,
       arg_max(value, (broker_ts, kafka_partition, kafka_offset)) AS last_value
FROM readings WHERE event_id IS NOT NULL GROUP BY event_id
HAVING count(DISTINCT (sensor_id, machine_id, site_id, measure_type, CASE WHEN isnan(value) THEN 'NaN' ELSE CAST(value AS VARCHAR) END,
                       unit, CASE WHEN isnan(signal_quality) THEN 'NaN' ELSE CAST(signal_quality AS VARCHAR) END,
                       battery_pct, "timestamp")) > 1
