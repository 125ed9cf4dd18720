SELECT feed_id, make_timestamp(epoch_us(fetched_at))::DATE AS poll_date, count(*) AS n_readings,
       count(*) FILTER (age_s > 60) AS n_stale, avg(age_s) AS avg_age_s, max(age_s) AS max_age_s
FROM (SELECT *, (floor(epoch_us(fetched_at) / 1000) - ts_ms) / 1000 AS age_s FROM {{readings}})
GROUP BY ALL
