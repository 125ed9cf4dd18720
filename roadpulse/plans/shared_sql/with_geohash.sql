-- The rows that have a valid point, with its 12-character geohash as "hash", found by halving intervals.
WITH RECURSIVE halved AS (
    SELECT DISTINCT lat, lon, 0 AS step, 0::BIGINT AS bits, 0::DOUBLE AS mid_lat, 0::DOUBLE AS mid_lon
    FROM <rows> WHERE abs(lat) <= 90 AND abs(lon) <= 180
    UNION ALL
    SELECT lat, lon, step + 1, 4 * bits + 2 * (lon >= mid_lon)::INT + (lat >= mid_lat)::INT,
           mid_lat + if(lat >= mid_lat, 45, -45) / 2 ** step, mid_lon + if(lon >= mid_lon, 90, -90) / 2 ** step
    FROM halved WHERE step < 30
), hashes AS (
    SELECT lat, lon, array_to_string(
        ['0123456789bcdefghjkmnpqrstuvwxyz'[1 + ((bits >> (55 - 5 * n)) & 31)] FOR n IN range(12)], '') AS hash
    FROM halved WHERE step = 30
)
SELECT * FROM <rows> JOIN hashes USING (lat, lon)
