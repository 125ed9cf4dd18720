SELECT event_id, mid, ts_ms, lon, lat, speed, tmc_code FROM speed_events
WHERE lat BETWEEN 34.5e0 AND 46.35212e0 AND lon BETWEEN -0.82437e0 AND 18e0
