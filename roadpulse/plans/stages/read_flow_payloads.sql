SELECT snapshot_id, feed_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       strlen(body)::INT AS n_bytes, sha256(body) AS sha256
FROM flow_snapshots
