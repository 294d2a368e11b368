, batches AS (
    SELECT epoch_us(broker_ts) // 10000000 AS batch, max(event_ts) AS newest FROM readings GROUP BY 1
),
marks AS (
    SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM batches
),
lost AS (
    SELECT event_id, CAST(count(*) AS BIGINT) AS n_copies
    FROM readings JOIN marks ON epoch_us(broker_ts) // 10000000 = batch
    WHERE event_id IS NOT NULL
    GROUP BY event_id HAVING bool_and(coalesce(event_ts <= watermark, false))
)
SELECT event_id, sensor_id, machine_id, event_ts, event_date, broker_ts, value, is_anomaly, n_copies
FROM clean JOIN lost USING (event_id)
