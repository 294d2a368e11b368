SELECT * FROM windows ORDER BY machine_id, window_start LIMIT 20
