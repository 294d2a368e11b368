, latest_revision AS (
    SELECT * FROM (
        SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, measure_type,
               CAST(nominal_min AS DOUBLE) AS nominal_min, CAST(nominal_max AS DOUBLE) AS nominal_max, manufacturer,
               CAST(installed_on AS DATE) AS installed_on, CAST(accuracy AS DOUBLE) AS accuracy,
               row_number() OVER (PARTITION BY regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') ORDER BY batch_no DESC, revision_id DESC) AS rn
        FROM sensor_revisions
        WHERE coalesce(regexp_full_match(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g'), 'cpt-[0-9]{8}'), false)
          AND coalesce(measure_type IN ('temperature', 'vibration', 'pressure'), false)
          AND coalesce(regexp_full_match(nominal_min, '[+-]?[0-9]+(\.[0-9]+)?'), false)
          AND coalesce(regexp_full_match(nominal_max, '[+-]?[0-9]+(\.[0-9]+)?'), false)
          AND coalesce(regexp_full_match(installed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(installed_on, '%Y-%m-%d') IS NOT NULL, false)
          AND coalesce(regexp_full_match(accuracy, '[+-]?[0-9]+(\.[0-9]+)?'), false)
    ) WHERE rn = 1
)
SELECT * FROM sensors WHERE sensor_id NOT IN (SELECT sensor_id FROM latest_revision)
UNION ALL
SELECT sensor_id, measure_type, nominal_min, nominal_max, manufacturer, installed_on, accuracy FROM latest_revision
