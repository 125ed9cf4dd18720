WITH slow AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY window_end, tmc_code) AS node FROM {{measured}} WHERE speed < 20
), touching AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b FROM slow x JOIN slow y USING (window_end) WHERE {{distance a=x b=y}} <= 600
    UNION ALL
    SELECT x.node, y.node FROM slow x JOIN slow y USING (tmc_code)
    WHERE abs(epoch(x.window_end) - epoch(y.window_end)) = 300
)
SELECT min(window_end) AS first_end, arg_min(tmc_code, node) AS first_code, max(window_end) AS last_end,
       count(DISTINCT tmc_code) AS n_codes, count(*) AS n_samples, avg(speed) AS avg_speed
FROM slow JOIN {{least_connected edges=touching}} USING (node) GROUP BY least_node
