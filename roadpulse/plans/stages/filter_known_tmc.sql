SELECT snapshot_id, mid, ts_ms, speed, tmc_code FROM {{readings}} SEMI JOIN {{points}} USING (tmc_code)
