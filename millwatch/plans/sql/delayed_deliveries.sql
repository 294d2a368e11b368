SELECT kafka_partition, kafka_offset, event_id, sensor_id, event_ts, broker_ts,
       (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds,
       CASE WHEN (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 > 600 THEN 'late' ELSE 'early' END AS kind
FROM readings WHERE event_ts IS NOT NULL
  AND ((epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 > 600 OR (epoch_us(broker_ts) - epoch_us(event_ts)) < 0)
