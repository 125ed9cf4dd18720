WITH days AS (SELECT tmc_code, window_end::DATE AS shift_date, avg(speed) AS speed FROM {{measured}} GROUP BY ALL),
splits AS (
    SELECT tmc_code, count(*) OVER (PARTITION BY tmc_code) AS n_days, shift_date,
           avg(speed) OVER earlier AS speed_before, avg(speed) OVER later AS speed_after,
           count(*) OVER earlier * var_pop(speed) OVER earlier + count(*) OVER later * var_pop(speed) OVER later
               AS squared_error
    FROM days
    WINDOW earlier AS (PARTITION BY tmc_code ORDER BY shift_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY tmc_code ORDER BY shift_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3
)
SELECT * EXCLUDE (squared_error)
FROM (SELECT * FROM splits QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY tmc_code) + 1e-6)
QUALIFY row_number() OVER (PARTITION BY tmc_code ORDER BY shift_date) = 1
