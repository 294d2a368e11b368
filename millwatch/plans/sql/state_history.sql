, waves AS (SELECT DISTINCT CAST(broker_ts AS DATE) AS wave_date FROM readings),
-- The clean table as it stands after each broker day: the first delivered copy of each
-- event id among the messages stored up to that day.
wave_clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, w.wave_date,
               row_number() OVER (PARTITION BY w.wave_date, r.event_id ORDER BY r.broker_ts, r.kafka_partition, r.kafka_offset) AS rn
        FROM readings r JOIN waves w ON CAST(r.broker_ts AS DATE) <= w.wave_date
        WHERE r.event_id IS NOT NULL) WHERE rn = 1
),
-- Readings a wave's merge brings: those whose kept copy was stored on that day.
arrivals AS (
    SELECT wave_date, sensor_id, max(event_ts) AS newest
    FROM wave_clean
    WHERE CAST(broker_ts AS DATE) = wave_date AND sensor_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY wave_date, sensor_id
),
-- Stored time before a wave: the newest reading of the sensor in the previous day's table.
wave_order AS (SELECT wave_date, lag(wave_date) OVER (ORDER BY wave_date) AS prev_date FROM waves),
stored AS (
    SELECT o.wave_date, c.sensor_id, max(c.event_ts) AS stored_ts
    FROM wave_order o JOIN wave_clean c ON c.wave_date = o.prev_date
    WHERE c.sensor_id IS NOT NULL AND c.event_ts IS NOT NULL
    GROUP BY o.wave_date, c.sensor_id
),
changes AS (
    SELECT a.wave_date,
           CAST(count(*) FILTER (WHERE s.sensor_id IS NULL) AS BIGINT) AS n_inserted,
           CAST(count(*) FILTER (WHERE s.sensor_id IS NOT NULL AND a.newest >= s.stored_ts) AS BIGINT) AS n_updated
    FROM arrivals a LEFT JOIN stored s ON s.wave_date = a.wave_date AND s.sensor_id = a.sensor_id
    GROUP BY a.wave_date
)
SELECT CAST(row_number() OVER (ORDER BY wave_date) AS BIGINT) AS version, wave_date, 'MERGE' AS operation, n_inserted, n_updated
FROM changes WHERE n_inserted + n_updated > 0
