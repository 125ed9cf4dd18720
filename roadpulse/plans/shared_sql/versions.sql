-- Each code's points, with the time from which they are in force.
SELECT tmc_code, lat, lon, '-infinity'::TIMESTAMP AS since FROM {{points}}
UNION ALL
SELECT tmc_code, lat, lon, make_timestamp(epoch_us(edited_at)) FROM tmc_edits
WHERE abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY tmc_code, edited_at ORDER BY edit_id DESC) = 1
