-- The point of each code's latest valid edit.
SELECT tmc_code, lat, lon FROM tmc_edits WHERE abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY tmc_code ORDER BY edited_at DESC, edit_id DESC) = 1
