SELECT id AS message_id, tmc_code, epoch_ms(ts_ms) AS event_time,
       floor(epoch_us(arrived_at) / 1000)::BIGINT - ts_ms AS delay_ms
FROM {{log_events}}
