SELECT mid, ts_ms, lon, lat, speed, tmc_code FROM speed_events
