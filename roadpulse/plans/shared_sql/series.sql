-- The speed series: the last stored document of each code and window end.
SELECT * EXCLUDE (doc_id) FROM {{documents}}
QUALIFY row_number() OVER (PARTITION BY tmc_code, window_end ORDER BY doc_id DESC) = 1
