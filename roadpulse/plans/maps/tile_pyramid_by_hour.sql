WITH samples AS {{series}}
SELECT hash[:tile_chars] AS geohash, date_trunc('hour', window_end) AS hour_start, tile_chars,
       count(*) AS n_samples, count(DISTINCT tmc_code) AS n_codes,
       avg(speed) AS avg_speed, avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT *, unnest([3, 4, 5, 6, 7]) AS tile_chars FROM {{with_geohash rows=samples}})
GROUP BY ALL
