-- The speed series without negative speeds.
SELECT * FROM {{series}} WHERE speed >= 0
