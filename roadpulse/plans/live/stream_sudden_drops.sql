WITH means AS {{window_means events=table_events minutes=5}}
SELECT now.tmc_code, now.window_end, now.speed, earlier.speed AS previous_speed
FROM means now
JOIN means earlier ON earlier.tmc_code = now.tmc_code AND earlier.window_end = now.window_end - INTERVAL 5 MINUTES
WHERE now.is_closed AND earlier.speed >= 1e-6 AND earlier.speed / 2 - now.speed > 1e-6
