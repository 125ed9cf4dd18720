WITH samples AS (
    SELECT * RENAME (window_end AS sample_end), window_end <= TIMESTAMP '2025-03-10' AS is_old FROM {{series}}
)
SELECT tmc_code, if(is_old, date_trunc('hour', sample_end + INTERVAL 3599 SECONDS), sample_end) AS window_end,
       if(is_old, 60, 5) AS span_minutes, count(*) AS n_samples, avg(speed) AS speed,
       first(lat ORDER BY sample_end) AS lat, first(lon ORDER BY sample_end) AS lon
FROM samples GROUP BY ALL
