WITH points AS {{points}}, samples AS {{measured}},
neighbours AS (
    SELECT a.tmc_code, b.tmc_code AS source, {{distance a=a b=b}} AS metres, 1 / greatest(metres, 10) ** 2 AS weight
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE metres <= 1000
), estimates AS (
    SELECT n.tmc_code, window_end, count(*) AS n_sources, sum(weight * speed) / sum(weight) AS speed
    FROM neighbours n JOIN samples s ON s.tmc_code = n.source GROUP BY ALL
)
SELECT * FROM estimates ANTI JOIN samples USING (tmc_code, window_end)
