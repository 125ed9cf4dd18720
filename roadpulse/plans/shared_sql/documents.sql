-- The readable index documents.
WITH split AS (SELECT *, string_split(latlon, ',') AS parts, parts[1] AS y, parts[2] AS x FROM speed_docs)
SELECT doc_id, tmc_code, {{number text=y}} AS lat, {{number text=x}} AS lon, speed,
       {{time text=end_text}} AS window_end
FROM split
WHERE len(parts) = 2 AND abs(lat) <= 90 AND abs(lon) <= 180
  AND tmc_code IS NOT NULL AND speed IS NOT NULL AND window_end IS NOT NULL
