SELECT mid, ts_ms, lon, lat, speed, tmc_code, {{message_hex}} AS payload_hex
FROM (SELECT *, strlen(mid) AS mid_bytes FROM {{feed_events}})
