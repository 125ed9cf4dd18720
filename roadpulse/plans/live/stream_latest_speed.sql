SELECT tmc_code, ts_ms, mid, speed, lat, lon, count(*) OVER (PARTITION BY tmc_code) AS n_events FROM speed_events
QUALIFY row_number() OVER (PARTITION BY tmc_code ORDER BY ts_ms DESC, arrived_at DESC, event_id DESC) = 1
