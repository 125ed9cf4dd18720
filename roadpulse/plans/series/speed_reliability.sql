WITH samples AS (SELECT * FROM {{series}} WHERE speed > 0),
levels AS (
    SELECT tmc_code, quantile_disc(speed, 0.85) AS p85, quantile_disc(speed, 0.05) AS p5 FROM samples GROUP BY ALL
)
SELECT tmc_code, count(*) AS n_samples, p85 AS free_flow_speed, avg(p85 / speed) AS travel_time_index,
       p85 / p5 AS planning_time_index
FROM samples JOIN levels USING (tmc_code) GROUP BY ALL
