SELECT snapshot_id, mid, ts_ms, speed, tmc_code FROM {{readings}}
