WITH typical AS (
    SELECT tmc_code, hour(window_end) AS hour_of_day, avg(speed) AS typical_speed FROM {{measured}} GROUP BY ALL
)
SELECT live.tmc_code, window_end, speed, typical_speed, speed / nullif(typical_speed, 0) AS speed_ratio
FROM {{window_means events=table_events minutes=5}} live
LEFT JOIN typical ON typical.tmc_code = live.tmc_code AND hour_of_day = hour(window_end)
WHERE is_closed
