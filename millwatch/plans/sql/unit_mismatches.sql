SELECT event_id, sensor_id, measure_type, unit, expected_unit FROM (
    SELECT *, CASE measure_type WHEN 'temperature' THEN 'celsius' WHEN 'vibration' THEN 'mm/s' WHEN 'pressure' THEN 'bar' END AS expected_unit
    FROM clean
) WHERE expected_unit IS NOT NULL AND unit IS NOT NULL AND unit <> expected_unit
