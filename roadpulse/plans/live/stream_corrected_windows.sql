WITH delivered AS (
    SELECT *, epoch_ms({{window_end minutes=5}}) AS window_end,
           (arrived_at >= '2025-03-19 08:10:00+00')::INT + (arrived_at >= '2025-03-19 16:30:00+00')::INT
           + (arrived_at >= '2025-03-20 08:10:00+00')::INT AS delivery
    FROM speed_events
)
SELECT tmc_code, window_end, count(*) AS n_events, avg(speed) AS speed, count(DISTINCT delivery)::INT AS n_versions,
       avg(speed) FILTER (is_first) AS first_speed
FROM (SELECT *, delivery = min(delivery) OVER (PARTITION BY tmc_code, window_end) AS is_first FROM delivered)
GROUP BY ALL
