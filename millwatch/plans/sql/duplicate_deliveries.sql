SELECT event_id, CAST(count(*) AS BIGINT) AS n_copies, CAST(count(DISTINCT payload) AS BIGINT) AS n_payloads,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM readings_p WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
