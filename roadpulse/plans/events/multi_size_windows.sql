SELECT window_minutes, tmc_code, epoch_ms({{window_end minutes=window_minutes}}) AS window_end,
       count(*) AS n_events, avg(speed) AS speed, min(speed) AS min_speed, max(speed) AS max_speed
FROM (SELECT *, unnest([3, 7, 15, 60]) AS window_minutes FROM speed_events)
GROUP BY ALL
