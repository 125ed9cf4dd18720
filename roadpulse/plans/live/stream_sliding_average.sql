SELECT tmc_code, epoch_ms(end_ms) AS window_end, count(*) AS n_events, avg(speed) AS speed
FROM (SELECT *, {{window_end minutes=5}} + unnest([0, 300000, 600000]) AS end_ms FROM speed_events)
WHERE end_ms <= (SELECT max(ts_ms) - 60000 FROM speed_events)
GROUP BY ALL
