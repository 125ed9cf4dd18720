WITH samples AS (
    SELECT *, speed < quantile_disc(speed, 0.85) OVER (PARTITION BY tmc_code) / 2 AS is_congested FROM {{measured}}
), marked AS (
    SELECT *, coalesce(NOT lag(is_congested) OVER in_order
                       OR window_end != lag(window_end) OVER in_order + INTERVAL 5 MINUTES, true) AS is_start
    FROM samples WINDOW in_order AS (PARTITION BY tmc_code ORDER BY window_end)
)
SELECT tmc_code, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS n_windows,
       min(speed) AS min_speed, avg(speed) AS avg_speed
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY tmc_code ORDER BY window_end) AS run
      FROM marked WHERE is_congested)
GROUP BY tmc_code, run HAVING n_windows >= 3
