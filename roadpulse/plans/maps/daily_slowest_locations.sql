WITH samples AS {{measured}},
means AS (
    SELECT hash[:4] AS geohash, window_end::DATE AS speed_date, tmc_code,
           count(*) AS n_samples, avg(speed) AS avg_speed
    FROM {{with_geohash rows=samples}} GROUP BY ALL HAVING n_samples >= 6
)
SELECT geohash, speed_date,
       (row_number() OVER (PARTITION BY geohash, speed_date ORDER BY round(avg_speed, 6), tmc_code))::INT
           AS slow_rank,
       tmc_code, n_samples, avg_speed
FROM means QUALIFY slow_rank <= 5
