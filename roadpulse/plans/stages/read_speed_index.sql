SELECT tmc_code, window_end, lat, lon, speed FROM {{window_means events=log_events minutes=5}}
WHERE window_end BETWEEN TIMESTAMP '2025-03-17 12:00' AND TIMESTAMP '2025-03-18 12:00'
