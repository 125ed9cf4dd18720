WITH logged AS {{window_means events=log_events minutes=5}},
stored AS (
    SELECT * FROM {{series}}
    WHERE window_end BETWEEN (SELECT min(window_end) FROM logged) AND (SELECT max(window_end) FROM logged)
)
SELECT tmc_code, window_end, stored.speed AS index_speed, logged.speed AS log_speed,
       CASE WHEN log_speed IS NULL THEN 'only_index' WHEN index_speed IS NULL THEN 'only_log'
            WHEN abs(index_speed - log_speed) > 1.000001e0 THEN 'differs' ELSE 'agrees' END AS status
FROM stored FULL JOIN logged USING (tmc_code, window_end)
