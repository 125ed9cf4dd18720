WITH slow AS (SELECT DISTINCT mid, tmc_code, ts_ms FROM speed_events WHERE speed >= 0 AND speed < 20)
SELECT mid, a.tmc_code AS from_code, a.ts_ms AS from_ts_ms, b.tmc_code AS to_code, b.ts_ms AS to_ts_ms
FROM slow a JOIN slow b USING (mid)
WHERE a.tmc_code != b.tmc_code AND b.ts_ms - a.ts_ms BETWEEN 1 AND 120000
