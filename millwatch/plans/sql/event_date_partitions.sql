SELECT event_date, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM readings GROUP BY event_date
