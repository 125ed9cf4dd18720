WITH chosen AS (SELECT * FROM {{documents}} WHERE window_end BETWEEN TIMESTAMP '2025-03-05' AND TIMESTAMP '2025-03-12')
SELECT hash[:6] AS geohash, count(*) AS n_docs, avg(speed) AS avg_speed, avg(lat) AS lat, avg(lon) AS lon
FROM {{with_geohash rows=chosen}} GROUP BY geohash
