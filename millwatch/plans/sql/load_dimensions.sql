, winners AS (
    SELECT * FROM (
        SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, measure_type,
               CAST(nominal_min AS DOUBLE) AS nominal_min, CAST(nominal_max AS DOUBLE) AS nominal_max, manufacturer,
               CAST(installed_on AS DATE) AS installed_on, CAST(accuracy AS DOUBLE) AS accuracy, batch_no, revision_id,
               row_number() OVER (PARTITION BY batch_no, regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') ORDER BY revision_id DESC) AS rn
        FROM sensor_revisions
        WHERE coalesce(regexp_full_match(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g'), 'cpt-[0-9]{8}'), false)
          AND coalesce(measure_type IN ('temperature', 'vibration', 'pressure'), false)
          AND coalesce(regexp_full_match(nominal_min, '[+-]?[0-9]+(\.[0-9]+)?'), false)
          AND coalesce(regexp_full_match(nominal_max, '[+-]?[0-9]+(\.[0-9]+)?'), false)
          AND coalesce(regexp_full_match(installed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(installed_on, '%Y-%m-%d') IS NOT NULL, false)
          AND coalesce(regexp_full_match(accuracy, '[+-]?[0-9]+(\.[0-9]+)?'), false)
    ) WHERE rn = 1
),
steps AS (
    SELECT sensor_id, batch_no, {'a': measure_type, 'b': nominal_min, 'c': nominal_max, 'd': manufacturer, 'e': installed_on, 'f': accuracy} AS now FROM winners
    UNION ALL
    SELECT sensor_id, -1, {'a': measure_type, 'b': nominal_min, 'c': nominal_max, 'd': manufacturer, 'e': installed_on, 'f': accuracy} FROM sensors
),
changes AS (
    SELECT batch_no, now, lag(now) OVER (PARTITION BY sensor_id ORDER BY batch_no) AS before,
           lag(batch_no) OVER (PARTITION BY sensor_id ORDER BY batch_no) IS NOT NULL AS known
    FROM steps
),
valid AS (
    SELECT batch_no, count(*) FILTER (WHERE NOT known) AS n_inserted, count(*) FILTER (WHERE known AND now IS DISTINCT FROM before) AS n_updated,
           count(*) FILTER (WHERE known AND now IS NOT DISTINCT FROM before) AS n_unchanged
    FROM changes WHERE batch_no >= 0 GROUP BY batch_no
),
lines AS (
    SELECT r.batch_no, count(*) FILTER (WHERE NOT (
               coalesce(regexp_full_match(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g'), 'cpt-[0-9]{8}'), false)
               AND coalesce(measure_type IN ('temperature', 'vibration', 'pressure'), false)
               AND coalesce(regexp_full_match(nominal_min, '[+-]?[0-9]+(\.[0-9]+)?'), false)
               AND coalesce(regexp_full_match(nominal_max, '[+-]?[0-9]+(\.[0-9]+)?'), false)
               AND coalesce(regexp_full_match(installed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(installed_on, '%Y-%m-%d') IS NOT NULL, false)
               AND coalesce(regexp_full_match(accuracy, '[+-]?[0-9]+(\.[0-9]+)?'), false))) AS n_invalid
    FROM sensor_revisions r GROUP BY r.batch_no
),
loads AS (
    SELECT 'sites' AS dimension, -1 AS batch_no, count(*) AS n_inserted, 0 AS n_updated, 0 AS n_unchanged, 0 AS n_invalid FROM sites
    UNION ALL SELECT 'machines', -1, count(*), 0, 0, 0 FROM machines
    UNION ALL SELECT 'sensors', -1, count(*), 0, 0, 0 FROM sensors
    UNION ALL SELECT 'sensors', batch_no, coalesce(n_inserted, 0), coalesce(n_updated, 0), coalesce(n_unchanged, 0), n_invalid FROM lines LEFT JOIN valid USING (batch_no)
)
SELECT dimension, dense_rank() OVER (ORDER BY batch_no) AS load_no, n_inserted, n_updated, n_unchanged, n_invalid,
       CAST(sum(n_inserted) OVER (PARTITION BY dimension ORDER BY batch_no) AS BIGINT) AS n_rows
FROM loads
