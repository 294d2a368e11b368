SELECT c.sensor_id, c.min_value, c.max_value, c.n_nan, c.n_null, s.nominal_min, s.nominal_max
FROM (SELECT sensor_id, min(value) FILTER (WHERE NOT isnan(value)) AS min_value, max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
             CAST(count(*) FILTER (WHERE isnan(value)) AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null
      FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id) c
LEFT JOIN sensors s ON c.sensor_id = s.sensor_id
