WITH stops AS (SELECT DISTINCT mid, tmc_code FROM speed_events),
joined AS MATERIALIZED (SELECT DISTINCT x.tmc_code AS a, y.tmc_code AS b FROM stops x JOIN stops y USING (mid))
SELECT node AS tmc_code, least_node AS network_code, count(*) OVER (PARTITION BY least_node) AS n_codes
FROM {{least_connected edges=joined}}
