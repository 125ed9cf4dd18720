WITH samples AS {{measured}},
pairs AS (
    SELECT a.tmc_code, a.speed AS x, b.speed AS y
    FROM samples a JOIN samples b ON b.tmc_code = a.tmc_code AND b.window_end = a.window_end + INTERVAL 5 MINUTES
), lines AS (
    SELECT tmc_code, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY tmc_code HAVING n_pairs >= 20 AND max(x) - min(x) > 1e-6
)
SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse FROM lines JOIN pairs USING (tmc_code) GROUP BY ALL
