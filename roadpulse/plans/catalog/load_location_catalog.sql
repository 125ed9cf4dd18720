SELECT tmc_code, last(lat ORDER BY entry_id) AS lat, last(lon ORDER BY entry_id) AS lon,
       count(*) AS n_entries, count(DISTINCT (lat, lon)) AS n_points
FROM tmc_catalog WHERE abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY tmc_code
