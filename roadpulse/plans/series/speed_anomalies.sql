WITH slotted AS (SELECT *, (tmc_code, isodow(window_end) > 5, hour(window_end)) AS slot FROM {{measured}}),
centred AS (
    SELECT *, quantile_disc(speed, 0.5) OVER (PARTITION BY slot) AS usual_speed
    FROM slotted QUALIFY count(*) OVER (PARTITION BY slot) >= 10
)
SELECT tmc_code, window_end, speed, usual_speed,
       quantile_disc(abs(speed - usual_speed), 0.5) OVER (PARTITION BY slot) AS usual_deviation
FROM centred QUALIFY abs(speed - usual_speed) > 5 * usual_deviation + 1e-6
