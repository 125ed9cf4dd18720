SELECT message_id, id IS NULL AS is_corrupt, mid, ts_ms, lon, lat, speed, tmc_code,
       epoch_ms(ts_ms)::DATE AS event_date
FROM event_log LEFT JOIN {{log_events}} ON id = message_id
