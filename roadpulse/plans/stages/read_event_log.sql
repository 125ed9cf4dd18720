SELECT message_id, log_partition, log_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       lower(hex(payload)) AS payload_hex
FROM event_log
