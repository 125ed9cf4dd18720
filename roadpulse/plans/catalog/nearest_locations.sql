WITH points AS {{points}}
SELECT tmc_code,
       (row_number() OVER (PARTITION BY tmc_code ORDER BY distance_m, neighbour_code))::INT AS neighbour_rank,
       neighbour_code, distance_m
FROM (SELECT a.tmc_code, b.tmc_code AS neighbour_code, {{distance a=a b=b}} AS distance_m
      FROM points a JOIN points b ON a.tmc_code != b.tmc_code AND b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02)
WHERE distance_m <= 2000
QUALIFY neighbour_rank <= 3
