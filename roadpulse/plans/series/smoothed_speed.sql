WITH RECURSIVE samples AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS n, epoch(window_end) - epoch(lag(window_end) OVER in_order) AS gap_s,
           avg(speed) OVER (in_order RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW) AS hour_mean
    FROM {{measured}} WINDOW in_order AS (PARTITION BY tmc_code ORDER BY window_end)
), smoothed AS (
    SELECT tmc_code, n, speed AS smooth_speed FROM samples WHERE gap_s IS NULL OR gap_s > 3600
    UNION ALL
    SELECT s.tmc_code, s.n, 0.5 ** (gap_s / 900) * smooth_speed + (1 - 0.5 ** (gap_s / 900)) * speed
    FROM smoothed p JOIN samples s ON s.tmc_code = p.tmc_code AND s.n = p.n + 1 AND gap_s <= 3600
)
SELECT tmc_code, window_end, hour_mean, smooth_speed FROM samples JOIN smoothed USING (tmc_code, n)
