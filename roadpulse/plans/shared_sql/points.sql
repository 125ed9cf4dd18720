-- The current point of each catalogued code.
SELECT tmc_code, lat, lon FROM tmc_catalog WHERE abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY tmc_code ORDER BY entry_id DESC) = 1
