SELECT tmc_code, window_end, lat, lon, speed, n_events FROM {{window_means events=table_events minutes=5}}
