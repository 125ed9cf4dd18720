WITH samples AS (
    SELECT *, quantile_disc(speed, 0.85) OVER (PARTITION BY tmc_code) AS free_flow FROM {{series}} WHERE speed > 0
)
SELECT hash[:4] AS geohash, date_trunc('hour', window_end) AS hour_start, count(*) AS n_samples,
       avg(if(speed < free_flow, free_flow / speed - 1, 0)) AS congestion_level,
       count(*) FILTER (2 * speed < free_flow) / count(*) AS congested_share
FROM {{with_geohash rows=samples}} GROUP BY ALL
