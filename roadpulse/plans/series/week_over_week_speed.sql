WITH samples AS {{measured}}
SELECT now.tmc_code, now.window_end::DATE AS speed_date, count(*) AS n_pairs, avg(now.speed) AS speed,
       avg(earlier.speed) AS prior_speed, avg(now.speed) / nullif(avg(earlier.speed), 0) AS speed_ratio
FROM samples now
JOIN samples earlier ON earlier.tmc_code = now.tmc_code AND earlier.window_end = now.window_end - INTERVAL 168 HOURS
GROUP BY ALL
