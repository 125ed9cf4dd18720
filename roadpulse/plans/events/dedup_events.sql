SELECT mid, tmc_code, ts_ms, speed, lat, lon, count(*) OVER (PARTITION BY mid, tmc_code, ts_ms) AS n_copies
FROM speed_events
QUALIFY row_number() OVER (PARTITION BY mid, tmc_code, ts_ms ORDER BY speed, lat, lon) = 1
