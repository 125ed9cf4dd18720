SELECT log_partition, count(*) AS n_messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS n_missing, count(*) FILTER (step > 1) AS n_holes,
       count(*) - count(id) AS n_corrupt, count(id) - count(DISTINCT payload) FILTER (id IS NOT NULL) AS n_repeats
FROM (SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS step
      FROM event_log)
LEFT JOIN {{log_events}} ON id = message_id
GROUP BY log_partition
