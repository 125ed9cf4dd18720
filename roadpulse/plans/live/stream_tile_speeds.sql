WITH means AS (SELECT *, epoch_ms(window_end) - 1 AS ts_ms FROM {{window_means events=table_events minutes=5}})
SELECT hash[:6] AS geohash, epoch_ms(end_ms) AS window_end, count(*) AS n_docs, avg(speed) AS avg_speed
FROM (SELECT hash, speed, {{window_end minutes=15}} AS end_ms FROM {{with_geohash rows=means}})
WHERE end_ms <= (SELECT max(ts_ms) - 60000 FROM speed_events)
GROUP BY ALL
