WITH slow AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY tmc_code ORDER BY ts_ms) > 300000, true) AS is_start
    FROM speed_events WHERE speed >= 0 AND speed < 20
)
SELECT tmc_code, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_events, avg(speed) AS avg_speed
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY tmc_code ORDER BY ts_ms) AS spell FROM slow)
GROUP BY tmc_code, spell
HAVING last_ts_ms + 300000 <= (SELECT max(ts_ms) - 60000 FROM speed_events)
