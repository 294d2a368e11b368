, timed AS (
    SELECT *, (epoch_us(event_ts) - min(epoch_us(event_ts)) OVER (PARTITION BY sensor_id)) / 86400e6 AS day
    FROM clean WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND battery_pct IS NOT NULL
),
lines AS (
    SELECT sensor_id, count(*) AS n_readings, max(event_ts) AS last_ts, max(day) AS last_day, avg(day) AS mean_day, avg(battery_pct) AS mean_pct,
           CASE WHEN min(battery_pct) = max(battery_pct) THEN 0 ELSE regr_slope(battery_pct, day) END AS pct_per_day
    FROM timed GROUP BY sensor_id HAVING count(DISTINCT event_ts) > 1
),
levels AS (SELECT *, mean_pct + pct_per_day * (last_day - mean_day) AS level_pct FROM lines)
SELECT sensor_id, n_readings, last_ts, pct_per_day, level_pct,
       CASE WHEN level_pct < 30 - 1e-6 THEN 0.0
            WHEN pct_per_day < 0 THEN CASE WHEN level_pct <= 30 + 1e-6 THEN 0.0 ELSE (level_pct - 30) / -pct_per_day END END AS days_left
FROM levels
