SELECT event_id, {{message_hex}} AS payload_hex, (len(payload_hex) // 2)::INT AS n_bytes
FROM (SELECT *, strlen(mid) AS mid_bytes FROM speed_events)
