SELECT tmc_code, ts_ms AS last_ts_ms, max(speed) AS last_speed
FROM speed_events GROUP BY tmc_code, ts_ms
QUALIFY coalesce(lead(ts_ms) OVER (PARTITION BY tmc_code ORDER BY ts_ms) > ts_ms + 600000, true)
    AND ts_ms + 600000 < max(ts_ms) OVER () - 60000
