WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT from_code, to_code, 3.6 * length_m / speed AS link_s
    FROM {{link_occurrences}}
    JOIN (SELECT tmc_code AS to_code, avg(speed) AS speed FROM {{readings}} WHERE speed > 0 GROUP BY ALL)
    USING (to_code)
), routes (from_code, to_code, travel_s) USING KEY (from_code, to_code) AS (
    SELECT * FROM links WHERE link_s <= 300
    UNION ALL
    SELECT r.from_code, l.to_code, min(r.travel_s + link_s)
    FROM routes r JOIN links l ON l.from_code = r.to_code
    LEFT JOIN recurring.routes known ON known.from_code = r.from_code AND known.to_code = l.to_code
    WHERE r.travel_s + link_s <= 300 AND coalesce(r.travel_s + link_s < known.travel_s, true)
    GROUP BY r.from_code, l.to_code
)
SELECT * FROM routes WHERE from_code != to_code
