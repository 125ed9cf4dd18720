SELECT snapshot_id, mid, ts_ms, lon, lat, speed, tmc_code
FROM {{readings}} JOIN {{edited_points}} USING (tmc_code) ANTI JOIN {{points}} USING (tmc_code)
