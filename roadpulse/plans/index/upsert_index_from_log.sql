SELECT tmc_code, window_end, coalesce(logged.lat, stored.lat) AS lat, coalesce(logged.lon, stored.lon) AS lon,
       coalesce(logged.speed, stored.speed) AS speed,
       CASE WHEN logged.speed IS NULL THEN 'kept' WHEN stored.speed IS NULL THEN 'inserted' ELSE 'replaced' END
           AS outcome
FROM {{series}} stored FULL JOIN {{window_means events=log_events minutes=5}} logged USING (tmc_code, window_end)
