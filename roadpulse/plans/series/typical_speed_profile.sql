SELECT tmc_code, isodow(window_end) > 5 AS is_weekend, hour(window_end)::INT AS hour_of_day,
       count(*) AS n_samples, count(DISTINCT window_end::DATE) AS n_days, avg(speed) AS avg_speed,
       quantile_disc(speed, 0.15) AS p15, quantile_disc(speed, 0.5) AS p50, quantile_disc(speed, 0.85) AS p85
FROM {{measured}} GROUP BY ALL
