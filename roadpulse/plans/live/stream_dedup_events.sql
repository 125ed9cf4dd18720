SELECT mid, tmc_code, ts_ms, event_id, speed, lat, lon FROM speed_events
QUALIFY row_number() OVER (PARTITION BY mid, tmc_code, ts_ms ORDER BY event_id) = 1
