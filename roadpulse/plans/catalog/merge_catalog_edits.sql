SELECT tmc_code, coalesce(edit.lat, stored.lat) AS lat, coalesce(edit.lon, stored.lon) AS lon,
       CASE WHEN stored.lat IS NULL THEN 'added'
            WHEN edit.lat != stored.lat OR edit.lon != stored.lon THEN 'moved'
            ELSE 'kept' END AS outcome
FROM {{points}} stored FULL JOIN {{edited_points}} edit USING (tmc_code)
