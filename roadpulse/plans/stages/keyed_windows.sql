SELECT tmc_code, window_end, n_events FROM {{window_means events=log_events minutes=7}} WHERE is_closed
