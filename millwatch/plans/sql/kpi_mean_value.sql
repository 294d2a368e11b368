SELECT machine_id, CAST(count(*) AS BIGINT) AS n_windows, avg(avg_value) AS mean_of_window_means FROM windows GROUP BY machine_id
