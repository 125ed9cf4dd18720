WITH readable AS {{documents}}
SELECT hash[:5] AS geohash, window_end, count(*) AS n_docs, avg(speed) AS avg_speed, avg(lat) AS lat, avg(lon) AS lon
FROM {{with_geohash rows=readable}} GROUP BY ALL
