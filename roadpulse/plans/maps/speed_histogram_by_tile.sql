WITH counts AS (
    SELECT hash[:5] AS geohash, hour(epoch_ms(ts_ms))::INT AS hour_of_day,
           CASE WHEN speed < 0 THEN -10 WHEN speed >= 130 THEN 130 ELSE floor(speed)::INT // 10 * 10 END AS speed_band,
           count(*) AS n_events
    FROM {{with_geohash rows=speed_events}} GROUP BY ALL
)
SELECT *, n_events / sum(n_events) OVER (PARTITION BY geohash, hour_of_day) AS share FROM counts
