SELECT event_id, e.tmc_code, v.lat, v.lon,
       CASE WHEN v.lat IS NULL THEN 'unlocated'
            WHEN v.lat = e.lat AND v.lon = e.lon THEN 'same'
            ELSE 'corrected' END AS status
FROM speed_events e LEFT JOIN {{versions}} v ON v.tmc_code = e.tmc_code AND v.since <= epoch_ms(e.ts_ms)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY since DESC) = 1
