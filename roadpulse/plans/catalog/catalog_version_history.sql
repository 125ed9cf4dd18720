WITH moves AS (
    SELECT * FROM {{versions}}
    QUALIFY [lat, lon] IS DISTINCT FROM lag([lat, lon]) OVER (PARTITION BY tmc_code ORDER BY since)
)
SELECT tmc_code, (row_number() OVER in_order)::INT AS version_no, lat, lon,
       if(isfinite(since), since, NULL) AS valid_from, lead(since) OVER in_order AS valid_to
FROM moves WINDOW in_order AS (PARTITION BY tmc_code ORDER BY since)
