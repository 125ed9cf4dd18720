WITH delivered AS (
    SELECT *, {{window_end minutes=5}} AS end_ms,
           (arrived_at >= '2025-03-17 08:10:00+00')::INT + (arrived_at >= '2025-03-17 16:30:00+00')::INT
           + (arrived_at >= '2025-03-18 08:10:00+00')::INT AS delivery
    FROM {{log_events}}
), counted AS (
    SELECT * FROM delivered
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(end_ms > max(ts_ms) OVER earlier - 60000, true) AND end_ms <= max(ts_ms) OVER () - 60000
)
SELECT tmc_code, epoch_ms(end_ms) AS window_end, count(*) AS n_events, avg(speed) AS speed FROM counted GROUP BY ALL
