SELECT tmc_code, epoch_ms({{window_end minutes=5}}) AS window_end, count(*) AS n_events, avg(speed) AS raw_speed,
       count(*) FILTER (copy_no = 1) AS n_identities, avg(speed) FILTER (copy_no = 1) AS dedup_speed
FROM (SELECT *, row_number() OVER (PARTITION BY mid, tmc_code, ts_ms ORDER BY speed) AS copy_no FROM speed_events)
GROUP BY ALL HAVING max(copy_no) > 1
