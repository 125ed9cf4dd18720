WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_code, to_code FROM {{link_occurrences}}),
codes AS (SELECT from_code AS tmc_code FROM links UNION SELECT to_code FROM links),
routes (source, target, hops, n_routes) USING KEY (source, target) AS (
    SELECT tmc_code, tmc_code, 0, 1::DOUBLE FROM codes
    UNION ALL
    SELECT r.source, l.to_code, r.hops + 1, sum(r.n_routes)
    FROM routes r JOIN links l ON l.from_code = r.target
    ANTI JOIN recurring.routes known ON known.source = r.source AND known.target = l.to_code
    GROUP BY r.source, l.to_code, r.hops
), through AS (
    SELECT a.target AS tmc_code, sum(a.n_routes * b.n_routes / whole.n_routes) AS share
    FROM routes a JOIN routes b ON b.source = a.target
    JOIN routes whole ON whole.source = a.source AND whole.target = b.target AND whole.hops = a.hops + b.hops
    WHERE a.hops > 0 AND b.hops > 0 GROUP BY ALL
)
SELECT tmc_code, n_reachable, coalesce(share, 0) AS betweenness
FROM (SELECT source AS tmc_code, count(*) - 1 AS n_reachable FROM routes GROUP BY ALL)
LEFT JOIN through USING (tmc_code)
