SELECT pc, count(*) AS n_readings, count(DISTINCT snapshot_id) AS n_snapshots, count(DISTINCT feed_id) AS n_feeds,
       epoch_ms(min(ts_ms)) AS first_seen, epoch_ms(max(ts_ms)) AS last_seen
FROM {{readings}} WHERE pc NOT IN (SELECT tmc_code::VARCHAR FROM {{points}})
GROUP BY pc
