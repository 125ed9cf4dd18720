SELECT snapshot_id, mid, ts_ms, lon, lat, speed, tmc_code FROM {{feed_events}}
