SELECT tmc_code, count(*) AS n_events, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM speed_events GROUP BY tmc_code QUALIFY n_events * 1000 > n_total
