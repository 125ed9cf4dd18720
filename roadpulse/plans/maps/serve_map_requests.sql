WITH readable AS {{documents}},
requests AS (SELECT DISTINCT * FROM map_requests WHERE tile_chars BETWEEN 1 AND 12)
SELECT request_id, hash[:tile_chars] AS geohash, count(*) AS n_docs, avg(speed) AS avg_speed
FROM {{with_box rows=requests}}
JOIN {{with_geohash rows=readable}} ON lat BETWEEN south AND north AND lon BETWEEN west AND east
WHERE coalesce(epoch_us(window_end) >= epoch_us(from_ts), true)
  AND coalesce(epoch_us(window_end) <= epoch_us(to_ts), true)
GROUP BY ALL
