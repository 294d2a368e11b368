SELECT revision_id, batch_no, sensor_id, reason FROM (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g'), 'cpt-[0-9]{8}'), false) THEN 'bad_sensor_id'
        WHEN NOT coalesce(measure_type IN ('temperature', 'vibration', 'pressure'), false) THEN 'bad_measure_type'
        WHEN NOT coalesce(regexp_full_match(nominal_min, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_nominal_min'
        WHEN NOT coalesce(regexp_full_match(nominal_max, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_nominal_max'
        WHEN NOT coalesce(regexp_full_match(installed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(installed_on, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_installed_on'
        WHEN NOT coalesce(regexp_full_match(accuracy, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_accuracy'
    END AS reason FROM sensor_revisions
) WHERE reason IS NOT NULL
