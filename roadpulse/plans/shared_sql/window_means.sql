-- The mean and first point per code and window, and whether the final watermark closes the window.
SELECT tmc_code, epoch_ms(end_ms) AS window_end,
       first(lat ORDER BY arrived_at, id) AS lat, first(lon ORDER BY arrived_at, id) AS lon,
       avg(speed) AS speed, count(*) AS n_events, end_ms <= max(max(ts_ms)) OVER () - 60000 AS is_closed
FROM (SELECT *, {{window_end minutes=<minutes>}} AS end_ms FROM {{<events>}})
GROUP BY tmc_code, end_ms
