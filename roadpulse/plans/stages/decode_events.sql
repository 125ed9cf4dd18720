SELECT id AS message_id, mid, ts_ms, lon, lat, speed, tmc_code FROM {{log_events}}
